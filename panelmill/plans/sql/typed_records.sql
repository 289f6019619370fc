-- Every record with its codes normalised and its numbers read. Unreadable text gives null.
-- Most codes begin and end with visible ASCII and most periods are four digits. Seeing that is far
-- cheaper than trimming or matching the pattern.
SELECT
    seq,
    feed_idx,
    upper(IF(
        ref_area BETWEEN '!' AND '~' AND substr(ref_area, -1) BETWEEN '!' AND '~',
        ref_area,
        trim(BOTH :white_space FROM ref_area)
    )) AS country,
    IF(
        measure BETWEEN '!' AND '~' AND substr(measure, -1) BETWEEN '!' AND '~',
        measure,
        trim(BOTH :white_space FROM measure)
    ) AS indicator_raw,
    IF(period = rint(period) AND period < pow(2, 63), try_cast(period AS BIGINT), NULL) AS year,
    value,
    ref_area
FROM (
    -- inline() keeps later filters from parsing the text a second time.
    SELECT
        seq,
        feed_idx,
        ref_area,
        measure,
        inline(array(named_struct(
            'period', CASE
                WHEN octet_length(time_period) = 4 AND try_cast(time_period AS INT) >= 1000
                    THEN try_cast(time_period AS INT)
                WHEN time_period RLIKE :number_pattern THEN try_cast(time_period AS DOUBLE)
            END,
            'value', IF(obs_value RLIKE :number_pattern, try_cast(obs_value AS DOUBLE), NULL)
        )))
    FROM raw_feeds
)
