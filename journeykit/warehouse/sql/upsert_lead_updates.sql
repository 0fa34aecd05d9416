-- uses: crm_rows
WITH valid AS (FROM crm_rows WHERE prospect_id IS NOT NULL AND fault IS NULL)
SELECT w.prospect_id, w.record_no, w.created_date_key, w.max_stage_key, w.converted_flag,
       w.enrollment_date_key, w.commission_inr, p.max_stage_key AS prior_stage,
       CASE WHEN p.record_no IS NULL THEN 'inserted'
            WHEN p.record_no <> w.record_no THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (FROM valid QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no DESC) = 1) w
LEFT JOIN (FROM valid WHERE received_at < '2026-05-01'
           QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no DESC) = 1) p
       ON p.prospect_id = w.prospect_id
