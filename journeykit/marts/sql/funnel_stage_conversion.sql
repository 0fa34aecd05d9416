-- uses: loaded_leads, load_dim_channel
SELECT channel_name, channel_group, specialization,
       count(*) AS stage_1_captured,
       count(*) FILTER (max_stage_key > 1) AS stage_2_contacted,
       round(10000 * stage_2_contacted / stage_1_captured) / 100 AS pct_captured_to_contacted,
       count(*) FILTER (max_stage_key > 2) AS stage_3_qualified,
       round(10000 * stage_3_qualified / nullif(stage_2_contacted, 0)) / 100
           AS pct_contacted_to_qualified,
       count(*) FILTER (max_stage_key > 3) AS stage_4_applied,
       round(10000 * stage_4_applied / nullif(stage_3_qualified, 0)) / 100
           AS pct_qualified_to_applied,
       count(*) FILTER (max_stage_key > 4) AS stage_5_enrolled,
       round(10000 * stage_5_enrolled / nullif(stage_4_applied, 0)) / 100 AS pct_applied_to_enrolled,
       round(10000 * stage_5_enrolled / stage_1_captured) / 100 AS overall_conversion_rate
FROM loaded_leads JOIN load_dim_channel USING (channel_name)
GROUP BY channel_name, channel_group, specialization
