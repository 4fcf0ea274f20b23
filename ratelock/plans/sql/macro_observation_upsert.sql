-- uses: accepted_pulls
WITH entries AS (
    SELECT * EXCLUDE (pull), unnest(pull -> '$.observations[*]') AS entry,
        generate_subscripts(pull -> '$.observations[*]', 1) AS entry_no
    FROM accepted_pulls
)
SELECT DISTINCT ON (series_id, obs_date) series_id, try_cast(entry ->> 'date' AS DATE) AS obs_date,
    if(regexp_full_match(entry ->> 'value', '[-+]?[0-9.]+'), try_cast(entry ->> 'value' AS DOUBLE), NULL) AS obs_value,
    obs_value IS NULL AS is_missing, landed_ts AS pulled_ts
FROM entries
WHERE obs_date::VARCHAR = (entry ->> 'date')
ORDER BY series_id, obs_date, landed_ts DESC, file_name DESC, line_no DESC, entry_no DESC
