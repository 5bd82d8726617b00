SELECT column_name, count(finite) AS numeric_values,
       count(*) FILTER (isinf(number) OR regexp_full_match(lower(text), '[+-]?(nan|inf|infinity)'))
           AS non_finite,
       count(text) - numeric_values - non_finite AS non_numeric,
       min(finite) AS minimum, max(finite) AS maximum, fsum(finite) AS total, favg(finite) AS mean
FROM (SELECT *, if(isfinite(number), number, NULL) AS finite FROM $feed_cells)
RIGHT JOIN unnest(['sales', 'quantity', 'discount', 'profit']) t(column_name) USING (column_name)
GROUP BY column_name
