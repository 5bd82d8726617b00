SELECT column_name, raw_value, count(*) AS occurrences,
       count(*) OVER (PARTITION BY column_name) AS domain_size
FROM $feed_cells
WHERE text IS NOT NULL AND column_name IN (
    'country', 'state', 'ship_mode', 'segment', 'category', 'sub_category', 'region', 'discount')
GROUP BY column_name, raw_value
