-- Per feed, country and year: the number of valid records, and the winning value, which is null
-- where the allow-list leaves no record. The latest feed with a value supplies the panel's cell.
SELECT
    *,
    value IS NOT NULL AND row_number() OVER (
        PARTITION BY country, indicator, year ORDER BY value IS NULL, feed_idx DESC
    ) = 1 AS supplies_cell
FROM (
    SELECT /*+ REPARTITION_BY_RANGE(country) */
        feed_idx,
        country,
        year,
        indicator,
        -- One place in the list outweighs any tie break.
        max_by(value, tie_break - CAST(place AS DECIMAL(7, 0)) * 1E30BD) FILTER (WHERE place > 0)
            AS value,
        count(*) AS n_valid
    FROM valid_records
    GROUP BY feed_idx, country, year, indicator
)
