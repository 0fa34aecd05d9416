-- The touches of a load that sees only what was received before May.
-- uses: touch_rows, early_leads
SELECT *
FROM (FROM touch_rows WHERE received_at < '2026-05-01'
      QUALIFY row_number() OVER (PARTITION BY prospect_id, touch_seq ORDER BY record_no) = 1)
SEMI JOIN early_leads USING (prospect_id)
WHERE touch_seq IS NOT NULL AND touch_day IS NOT NULL
