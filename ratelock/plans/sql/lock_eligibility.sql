-- uses: dimension_keys
WITH decoded AS (
    SELECT DISTINCT loan_id, as_of_ts, lock_id, fico, ltv, llpa_pts,
        (SELECT code FROM dimension_keys WHERE dimension = 'note_structure' AND code = note_structure)
            AS note_structure_code,
        (SELECT code FROM dimension_keys WHERE dimension = 'property_type' AND code = property_type)
            AS property_type_code,
        (SELECT code FROM dimension_keys WHERE dimension = 'occupancy' AND code = occupancy) AS occupancy_code
    FROM loan_eligibility
    WHERE event_type = 'lock'
)
SELECT *,
    CASE left(note_structure_code, 3) WHEN 'ARM' THEN 'arm' WHEN 'FIX' THEN 'fixed' END AS amortization_type,
    CASE amortization_type WHEN 'arm' THEN 'sofr' END AS arm_index,
    CASE WHEN note_structure_code = 'FIX_30_BD21' THEN '2_1' WHEN note_structure_code = 'FIX_30_BD10' THEN '1_0'
        WHEN note_structure_code IS NOT NULL THEN 'none' END AS buydown_type,
    note_structure_code = 'FIX_30_IO10' AS io_flag,
    CASE WHEN io_flag THEN 120 END AS io_term_months
FROM decoded
