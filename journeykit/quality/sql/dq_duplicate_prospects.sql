SELECT prospect_id, count(*) AS row_count, count(DISTINCT record_no) AS record_count,
       min(record_no) AS kept_record_no,
       count(DISTINCT (lead_number, lead_created_date, utm_source, utm_medium, utm_campaign,
                       max_stage_reached, enrollment_date, commission_inr)) > 1 AS conflicting
FROM crm_leads
WHERE prospect_id IS NOT NULL
GROUP BY prospect_id
HAVING row_count > 1
