-- uses: accepted_pulls, macro_observation_upsert
WITH prints AS (
    FROM macro_observation_upsert WHERE NOT is_missing
), series AS (
    SELECT series_id, last(pull ORDER BY landed_ts, file_name, line_no) AS pull FROM accepted_pulls GROUP BY ALL
), days AS (
    SELECT series_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM prints
    GROUP BY series_id
)
SELECT d.*, before.obs_date = calendar_date AS is_observed, NOT is_observed AS is_interpolated,
    before.obs_value + (after.obs_value - before.obs_value) * (calendar_date - before.obs_date)
        / greatest(after.obs_date - before.obs_date, 1) AS daily_value,
    before.obs_date AS prev_obs_date, after.obs_date AS next_obs_date, s.native_frequency
FROM days d
ASOF JOIN prints before ON before.series_id = d.series_id AND before.obs_date <= d.calendar_date
ASOF JOIN prints after ON after.series_id = d.series_id AND after.obs_date >= d.calendar_date
JOIN (
    SELECT series_id, pull ->> 'native_frequency' AS native_frequency,
        pull ->> 'interpolate_daily' AS interpolate FROM series
) s ON s.series_id = d.series_id
WHERE is_observed OR s.interpolate = 'true'
