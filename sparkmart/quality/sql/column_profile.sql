SELECT column_name, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS observed_kinds,
       count(line) - count(text) AS missing_values,
       count(DISTINCT raw_value) FILTER (text IS NOT NULL) AS distinct_values
FROM (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN 'integer'
                   WHEN number IS NOT NULL THEN 'number'
                   WHEN day IS NOT NULL THEN 'date'
                   WHEN text IS NOT NULL THEN 'text' END AS kind
    FROM $feed_cells
)
RIGHT JOIN (SELECT column_name FROM (DESCRIBE order_feed)) USING (column_name)
GROUP BY column_name
