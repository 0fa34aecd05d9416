-- uses: spend_rows
SELECT *
FROM (FROM spend_rows
      QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date ORDER BY record_no) = 1)
WHERE fault IS NULL
