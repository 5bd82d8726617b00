-- One row per cell of the data rows, with its text stripped and read as a number and as a day.
SELECT *,
       try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS number,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND text >= '0001', try_cast(left(text, 10) AS DATE), NULL) AS day
FROM (
    SELECT *,
           nullif(regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               AS text
    FROM (SELECT COLUMNS(*)::VARCHAR, row_number() OVER () AS line FROM $data_rows)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE line)))
)
