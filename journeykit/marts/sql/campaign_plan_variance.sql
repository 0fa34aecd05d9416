-- uses: loaded_touches, loaded_spend
WITH plans AS (
    SELECT campaign_id, DATE '2026-01-01' + start_offset_days AS planned_start,
           DATE '2026-01-01' + coalesce(end_offset_days, 179) AS planned_end,
           if(isfinite(cpc_inr) AND cpc_inr > 0, cpc_inr, NULL) AS cpc_inr,
           if(isfinite(ctr) AND ctr > 0, ctr, NULL) AS ctr,
           if(isfinite(ident_rate) AND ident_rate > 0, ident_rate, NULL) AS ident_rate
    FROM (FROM campaign_plans
          QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY record_no) = 1)
    WHERE campaign_id IS NOT NULL AND start_offset_days BETWEEN 0 AND 364
      AND coalesce(end_offset_days, 179) BETWEEN 0 AND 364
), actuals AS (
    SELECT campaign_id, planned_start, planned_end, cpc_inr, ctr, ident_rate,
           coalesce(sum(impressions) FILTER (on_plan), 0)::BIGINT AS impressions,
           coalesce(sum(clicks) FILTER (on_plan), 0)::BIGINT AS clicks,
           coalesce(sum(spend_inr) FILTER (on_plan), 0)::DECIMAL(18, 2) AS spend_inr,
           (SELECT count(*) FROM loaded_touches t
            WHERE t.campaign_id = p.campaign_id
              AND touch_day BETWEEN planned_start AND planned_end) AS touches,
           coalesce(sum(spend_inr) FILTER (NOT on_plan), 0)::DECIMAL(18, 2) AS off_plan_spend_inr
    FROM (SELECT *, spend_day BETWEEN planned_start AND planned_end AS on_plan
          FROM plans LEFT JOIN loaded_spend USING (campaign_id)) p
    GROUP BY campaign_id, planned_start, planned_end, cpc_inr, ctr, ident_rate
)
SELECT * EXCLUDE (cpc_inr, ctr, ident_rate),
       spend_inr / nullif(clicks, 0) / cpc_inr AS cpc_ratio,
       clicks / nullif(impressions, 0) / ctr AS ctr_ratio,
       touches / nullif(clicks, 0) / ident_rate AS ident_ratio
FROM actuals
