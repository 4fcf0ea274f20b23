-- The fields of each CSV record line whose quotes are closed. Commas inside quotes are masked for the split.
WITH split AS (
    SELECT DISTINCT feed, file_name, line_no, landed_ts, string_split(array_to_string(
        list_transform(string_split(line_text, '"'), lambda part, i: if(i % 2 = 0, replace(part, ',', chr(1)), part)),
            '"'
    ), ',') AS raw
    FROM landed_files
    WHERE feed <> 'macro' AND line_no > 1 AND len(string_split(line_text, '"')) % 2 = 1
)
SELECT * EXCLUDE (raw), list_transform(
    list_transform(raw, lambda field: trim(replace(field, chr(1), ','), ' ')),
    lambda field: nullif(if(field LIKE '"%"', trim(replace(field[2:-2], '""', '"'), ' '), field), '')
) AS f
FROM split
