-- uses: lock_risk_asof, snapshot_with_note
SELECT r.channel, n.note_structure_code, r.rate_itm_bucket, count(*) AS lock_count,
    coalesce(sum(r.current_upb), 0) AS locked_upb, coalesce(sum(r.pt_weighted_upb), 0) AS ptwlv,
    coalesce(sum(r.econ_usd), 0) AS econ_usd, avg(r.pt_forecast) AS avg_pt,
    avg((r.pt_source = 'default')::INT) AS default_pt_share
FROM lock_risk_asof r JOIN snapshot_with_note n USING (as_of_date, lock_id)
GROUP BY ALL
