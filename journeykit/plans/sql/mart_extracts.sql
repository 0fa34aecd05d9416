-- The size, header and control total of each exported mart.
-- uses: daily_channel_kpis, funnel_stage_conversion, weekly_cohorts, channel_attribution
SELECT 'daily_channel_kpis' AS extract_name, count(*) AS row_count,
       concat_ws(',', 'date_key,full_date,week_start_date,month_start_date,channel_name',
                 'channel_group,is_paid,impressions,clicks,spend_inr,leads_generated,enrollments',
                 'revenue_inr,cpl_inr,cac_inr,roas') AS header,
       sum(spend_inr) AS total
FROM daily_channel_kpis
UNION ALL
SELECT 'funnel_stage_conversion', count(*),
       concat_ws(',', 'channel_name,channel_group,specialization,stage_1_captured',
                 'stage_2_contacted,pct_captured_to_contacted',
                 'stage_3_qualified,pct_contacted_to_qualified',
                 'stage_4_applied,pct_qualified_to_applied',
                 'stage_5_enrolled,pct_applied_to_enrolled,overall_conversion_rate'),
       sum(stage_1_captured)
FROM funnel_stage_conversion
UNION ALL
SELECT 'weekly_cohorts', count(*),
       concat_ws(',', 'year_num,week_start_date,cohort_status,cohort_leads,enrollments',
                 'conversion_rate_pct,avg_days_to_enroll,cohort_commission_inr,rev_per_lead_inr'),
       sum(cohort_commission_inr)
FROM weekly_cohorts
UNION ALL
SELECT 'channel_attribution', count(*),
       concat_ws(',', 'channel_name,channel_group,is_paid,total_spend_inr',
                 'ft_enrollments,ft_revenue,ft_cac,ft_roas', 'lt_enrollments,lt_revenue,lt_cac,lt_roas',
                 'lin_enrollments,lin_revenue,lin_cac,lin_roas',
                 'pb_enrollments,pb_revenue,pb_cac,pb_roas'),
       sum(lt_revenue)
FROM channel_attribution
