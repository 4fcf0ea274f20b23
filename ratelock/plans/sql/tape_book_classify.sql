-- uses: classified_tape
SELECT application_id, book_class, coupon_bucket, rate_itm_bucket, pt_source, upb, pt_weighted_upb, pt_used
FROM classified_tape
