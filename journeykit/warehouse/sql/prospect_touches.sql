-- The first record of every prospect and touch number, if it has a day.
-- uses: touch_rows
SELECT *
FROM (FROM touch_rows
      QUALIFY row_number() OVER (PARTITION BY prospect_id, touch_seq ORDER BY record_no) = 1)
WHERE prospect_id IS NOT NULL AND touch_seq IS NOT NULL AND touch_day IS NOT NULL
