SELECT column_name, raw_value, count(*) AS occurrences
FROM $feed_cells
WHERE raw_value <> coalesce(text, '')
GROUP BY ALL
