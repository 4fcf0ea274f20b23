-- The loan dimension without its surrogate key, which is free to be any unique number.
WITH daily AS (
    SELECT loan_id, as_of_ts::DATE AS effective_from, last(
        struct_pack(occupancy, property_type, note_structure, property_state, units, fico, ltv, cltv, dti,
            jumbo_flag, mi_flag, first_time_homebuyer)
        ORDER BY as_of_ts, event_type
    ) AS facts
    FROM loan_eligibility
    GROUP BY ALL
), changes AS (
    FROM daily QUALIFY facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY loan_id ORDER BY effective_from)
)
SELECT loan_id, effective_from, lead(effective_from) OVER (PARTITION BY loan_id ORDER BY effective_from)
    AS effective_to,
    effective_to IS NULL AS is_current, facts.*
FROM changes
