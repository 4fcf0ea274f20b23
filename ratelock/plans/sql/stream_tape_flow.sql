-- uses: stream_event_prints
WITH flows AS (
    SELECT print_ts, if(event_type = 'relock', 'lock', event_type) AS flow, count(*) AS n_events,
        count(*) FILTER (late_arrival_ind) AS n_late, coalesce(sum(upb), 0) AS upb
    FROM stream_event_prints
    WHERE event_type IN ('lock', 'relock', 'fallout', 'fund', 'renegotiate')
    GROUP BY ALL
)
SELECT *, (sum(n_events) OVER today)::BIGINT AS n_events_today, sum(upb) OVER today AS upb_today
FROM flows
WINDOW today AS (PARTITION BY flow, print_ts::DATE ORDER BY print_ts)
