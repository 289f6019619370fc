-- The records with a country, a year and a value, beside what their feed's spec says about them.
-- Codes and labels arrive as data and never as SQL text. The catalog has checked its own size.
SELECT /*+ BROADCAST(feed_config) */
    feed_idx,
    country,
    year,
    indicator,
    value,
    -- The measure's place in the allow-list, from 1. It is 0 or null if the measure is not listed.
    IF(allow_list IS NULL, 1, array_position(allow_list, indicator_raw)) AS place,
    -- The highest wins: the last record without an allow-list, and the first with one.
    IF(allow_list IS NULL, seq, -1 - seq) AS tie_break
FROM typed_records
JOIN feed_config USING (feed_idx)
WHERE ref_area IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
