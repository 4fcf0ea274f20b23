-- uses: macro_load_job, macro_desk_daily
SELECT lock_id, lock_ts::DATE AS lock_date, channel, original_upb, note_rate, r.* EXCLUDE (calendar_date),
    lock_ts::DATE IN (
        SELECT calendar_date FROM macro_load_job WHERE is_interpolated
            AND series_id IN ('DGS10', 'SOFR', 'MORTGAGE30US')
    ) AS uses_interpolation
FROM rate_locks LEFT JOIN macro_desk_daily r ON r.calendar_date = lock_ts::DATE
