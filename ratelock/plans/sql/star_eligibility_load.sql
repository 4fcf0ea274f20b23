-- uses: keyed_locks
SELECT DISTINCT loan_id, event_type, as_of_ts, as_of_ts::DATE AS as_of_date, lock_id, property_state,
    channel_key, product_key, purpose_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'occupancy' AND code = occupancy) AS occupancy_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'property_type' AND code = property_type)
        AS property_type_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'note_structure' AND code = note_structure)
        AS note_structure_key,
    fico, ltv, cltv, dti, llpa_pts
FROM loan_eligibility LEFT JOIN keyed_locks USING (lock_id)
