-- uses: crm_rows, touch_rows, spend_rows, loaded_leads
SELECT source_table, record_no, reason, count(*) AS copies
FROM (
    SELECT 'crm_leads' AS source_table, record_no,
           CASE WHEN prospect_id IS NULL THEN 'missing_key'
                WHEN record_no > min(record_no) OVER (PARTITION BY prospect_id) THEN 'repeated_key'
                ELSE fault END AS reason
    FROM crm_rows
    UNION ALL
    SELECT 'touchpoints', record_no,
           CASE WHEN prospect_id IS NULL OR touch_seq IS NULL THEN 'missing_key'
                WHEN record_no > min(record_no) OVER (PARTITION BY prospect_id, touch_seq)
                    THEN 'repeated_key'
                WHEN touch_day IS NULL THEN 'bad_date'
                WHEN prospect_id NOT IN (SELECT prospect_id FROM loaded_leads) THEN 'orphan' END
    FROM touch_rows
    UNION ALL
    SELECT 'ad_spend', record_no,
           CASE WHEN campaign_id IS NULL OR spend_date IS NULL THEN 'missing_key'
                WHEN record_no > min(record_no) OVER (PARTITION BY campaign_id, spend_date)
                    THEN 'repeated_key'
                ELSE fault END
    FROM spend_rows
)
WHERE reason IS NOT NULL
GROUP BY ALL
