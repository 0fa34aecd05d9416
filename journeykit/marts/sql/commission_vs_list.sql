-- uses: loaded_leads, white_space
SELECT prospect_id, specialization, commission_inr,
       (round_even(commission_inr / 100, 0) * 100)::DECIMAL(12, 2) AS rounded_commission_inr,
       coalesce(listed, 12000)::DECIMAL(10, 2) AS list_commission_inr,
       listed IS NULL AS used_default,
       (rounded_commission_inr - list_commission_inr)::DECIMAL(12, 2) AS gap_inr
FROM loaded_leads
LEFT JOIN (SELECT lower(trim(specialization, (FROM white_space))) AS course,
                  arg_min(list_commission_inr, record_no) AS listed
           FROM commission_rates WHERE list_commission_inr IS NOT NULL GROUP BY course)
       ON course = lower(specialization)
WHERE converted_flag = 1
