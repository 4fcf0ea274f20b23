-- uses: classified_tape
SELECT grouping(coupon_bucket) = 1 AS is_total, coupon_bucket, count(*) AS n_locks,
    coalesce(sum(upb) FILTER (book_class = 'open'), 0) AS locked_upb,
    coalesce(sum(pt_weighted_upb) FILTER (book_class = 'open'), 0) AS ptwlv,
    coalesce(sum(upb) FILTER (book_class = 'hfs'), 0) AS hfs_upb,
    coalesce(sum(upb) FILTER (book_class = 'sold'), 0) AS sold_upb,
    ptwlv + hfs_upb AS assumed_short_upb, avg((pt_source = 'default')::INT) AS default_pt_share,
    avg((book_class <> 'out')::INT) FILTER (book_class <> 'open') AS l2f_count,
    (hfs_upb + sold_upb) / nullif(sum(upb) FILTER (book_class <> 'open'), 0) AS l2f_vol
FROM classified_tape
WHERE book_class IN ('open', 'hfs', 'sold', 'out')
GROUP BY ROLLUP (coupon_bucket)
