-- uses: first_deliveries
SELECT event_id, lock_id, event_type, event_ts, ingested_ts, upb,
    time_bucket(INTERVAL 15 MINUTE, greatest(event_ts, ingested_ts) - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE
        AS print_ts,
    event_ts <= print_ts - INTERVAL 15 MINUTE AS late_arrival_ind
FROM first_deliveries
