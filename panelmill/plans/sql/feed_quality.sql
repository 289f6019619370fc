-- Shape, repeats and year coverage per feed and country. A feed without rows gets one empty row.
WITH eras AS (
    -- Distinct years are counted as bits, 64 to an era, which needs far fewer groups than years do.
    SELECT
        feed_idx,
        country,
        min(year) FILTER (WHERE value IS NOT NULL) AS first_year,
        max(year) FILTER (WHERE value IS NOT NULL) AS last_year,
        count(value) AS n_clean,
        bit_count(bit_or(year_bit) FILTER (WHERE value IS NOT NULL)) AS n_clean_years,
        sum(n_valid) AS n_valid,
        bit_count(bit_or(year_bit)) AS n_valid_years
    FROM (SELECT *, shiftleft(1L, int(year & 63)) AS year_bit FROM feed_tallies)
    GROUP BY feed_idx, country, shiftright(year, 6)
),

countries AS (
    SELECT
        feed_idx,
        country,
        min(first_year) AS first_year,
        max(last_year) AS last_year,
        sum(n_clean) AS n_rows,
        sum(n_clean - n_clean_years) AS n_duplicates,
        sum(n_valid - n_valid_years) AS n_duplicates_before
    FROM eras
    GROUP BY feed_idx, country
    HAVING n_rows > 0
),

feeds AS (
    SELECT feed_idx, name AS feed, coalesce(n_rows, 0) AS feed_rows
    FROM feed_config
    LEFT JOIN (SELECT feed_idx, count(*) AS n_rows FROM clean_series GROUP BY feed_idx)
        USING (feed_idx)
)

SELECT /*+ BROADCAST(feeds) */
    feed_idx,
    feed,
    country,
    first_year,
    last_year,
    n_rows,
    feed_rows,
    4L AS n_cols,
    n_duplicates,
    n_duplicates_before
FROM countries
JOIN feeds USING (feed_idx)
UNION ALL
SELECT feed_idx, feed, NULL, NULL, NULL, 0, 0, 4, 0, 0
FROM feeds
WHERE feed_rows = 0
