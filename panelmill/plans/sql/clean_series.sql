-- One value per feed, country and year.
SELECT feed_idx, country, year, indicator, value
FROM feed_tallies
WHERE value IS NOT NULL
