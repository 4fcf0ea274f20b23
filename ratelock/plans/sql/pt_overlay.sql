-- uses: lock_event_load
WITH outcomes AS (
    SELECT event_ts::DATE AS event_date, status_before AS status, channel, purpose, product,
        count(*) AS n_outcomes, count(*) FILTER (event_type = 'fund') AS n_funded
    FROM lock_event_load
    WHERE event_type IN ('fund', 'fallout') AND status_before IN ('locked', 'approved', 'ctc', 'scheduled')
    GROUP BY ALL
), dated AS (
    SELECT *, (SELECT max(as_of_date) FROM pt_grids WHERE as_of_date < event_date) AS as_of_date FROM outcomes
)
SELECT d.* EXCLUDE (as_of_date), least(greatest(coalesce(g.pt_forecast, 0.75), 0.05), 0.99) AS pt_grid,
    n_funded / n_outcomes AS pt_live, if(n_outcomes >= 3, least(greatest(pt_live, 0.05), 0.99), NULL) AS overlay_pt
FROM dated d
LEFT JOIN (FROM pt_grids WHERE rate_itm_bucket IS NULL) g USING (as_of_date, status, channel, purpose, product)
