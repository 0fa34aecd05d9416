-- uses: funnel_stage_conversion
SELECT channel_group, sum(stage_1_captured)::BIGINT AS total_leads,
       sum(stage_2_contacted)::BIGINT AS contacted, sum(stage_3_qualified)::BIGINT AS qualified,
       sum(stage_4_applied)::BIGINT AS applied, sum(stage_5_enrolled)::BIGINT AS enrolled,
       round(10000 * enrolled / total_leads) / 100 AS overall_conversion_pct
FROM funnel_stage_conversion
GROUP BY channel_group
