-- uses: tape_csv_load, moneyness_buckets, last_night_cells
WITH classed AS (
    SELECT t.*, CASE
        WHEN lock_id IS NULL THEN 'funnel' WHEN status IN ('locked', 'approved', 'ctc', 'scheduled') THEN 'open'
        WHEN status = 'funded' THEN 'hfs' WHEN status = 'sold' THEN 'sold'
        WHEN status IN ('fallen_out', 'expired', 'withdrawn', 'denied') THEN 'out' ELSE 'unknown' END AS book_class,
        if(book_class = 'open', m.rate_itm_bucket, NULL) AS rate_itm_bucket
    FROM (SELECT *, coalesce(coalesce(net_price_current, lock_net_price) - lock_net_price, 1) AS move
        FROM tape_csv_load) t
    JOIN moneyness_buckets m ON move > low AND move <= high
)
SELECT c.*, leaf.unclipped AS grid_pt,
    CASE WHEN book_class <> 'open' THEN NULL WHEN leaf.rate IS NOT NULL THEN 'leaf'
        WHEN parent.rate IS NOT NULL THEN 'parent' ELSE 'default' END AS pt_source,
    CASE book_class WHEN 'open' THEN coalesce(leaf.rate, parent.rate, 0.75) WHEN 'hfs' THEN 1 WHEN 'out' THEN 0 END
        AS pt_used,
    round(upb::DECIMAL(24, 2) * pt_used, 2) AS pt_weighted_upb
FROM classed c
LEFT JOIN last_night_cells leaf USING (status, channel, purpose, product, rate_itm_bucket)
LEFT JOIN (FROM last_night_cells WHERE rate_itm_bucket IS NULL) parent USING (status, channel, purpose, product)
