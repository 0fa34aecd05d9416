-- The leads of a load that sees only what was received before May.
-- uses: crm_rows
SELECT *
FROM (FROM crm_rows WHERE received_at < '2026-05-01'
      QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no) = 1)
WHERE prospect_id IS NOT NULL AND fault IS NULL
