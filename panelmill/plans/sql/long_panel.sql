-- One value per country, indicator and year.
SELECT country, indicator, year, value
FROM feed_tallies
WHERE supplies_cell
