-- uses: snapshot_backfill
SELECT * FROM snapshot_backfill WHERE as_of_date = DATE '2026-06-30'
