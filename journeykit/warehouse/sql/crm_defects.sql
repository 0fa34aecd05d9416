-- uses: crm_rows, white_space
UNPIVOT (
    SELECT (SELECT count(*) FROM crm_leads) - count(*) AS exact_duplicate_rows_removed,
           count(*) FILTER (coalesce(trim(utm_campaign, (FROM white_space)), '') = '')
               AS utm_campaign_blank_filled,
           count(*) FILTER (is_paid = 1 AND campaign_tag = '(unmapped)')
               AS paid_leads_with_missing_campaign
    FROM (SELECT DISTINCT * FROM crm_rows)
) ON COLUMNS(*) INTO NAME metric VALUE value
