-- uses: crm_rows
SELECT DISTINCT record_no, violation, prospect_id, max_stage_reached
FROM (
    SELECT *, unnest(CASE
        WHEN max_stage_reached = 5
            THEN [if(enrollment_day IS NULL, 'missing_date', NULL),
                  if(commission_inr IS NULL, 'missing_commission', NULL)]
        WHEN max_stage_reached IN (1, 2, 3, 4)
            THEN [if(enrollment_day IS NULL, NULL, 'unexpected_date'),
                  if(commission_inr IS NULL, NULL, 'unexpected_commission')]
        ELSE ['bad_stage'] END) AS violation
    FROM crm_rows
)
WHERE violation IS NOT NULL
