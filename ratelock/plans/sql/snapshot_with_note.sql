-- uses: closed_book, lock_eligibility
SELECT DISTINCT ON (b.as_of_date, b.lock_id)
    b.as_of_date, b.lock_id, b.channel, e.note_structure_code, e.amortization_type, e.arm_index, e.buydown_type,
    e.property_type_code, e.occupancy_code, e.io_flag, e.io_term_months, b.current_upb, b.pt_weighted_upb, b.econ_usd
FROM closed_book b
LEFT JOIN lock_eligibility e ON e.lock_id = b.lock_id AND e.as_of_ts::DATE <= b.as_of_date
ORDER BY b.as_of_date, b.lock_id, e.as_of_ts DESC, e.loan_id DESC
