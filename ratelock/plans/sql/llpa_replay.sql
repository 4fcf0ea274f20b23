-- uses: lock_eligibility, loan_versions
SELECT loan_id, as_of_ts, as_of_ts::DATE AS lock_elig_date, llpa_pts, note_structure_code, occupancy_code,
    property_type_code, priced.fico AS fico_at_lock, priced.ltv AS ltv_at_lock, today.fico AS fico_now,
        today.ltv AS ltv_now
FROM lock_eligibility priced JOIN loan_versions today USING (loan_id)
WHERE today.is_current AND lock_elig_date >= DATE '2026-06-01'
