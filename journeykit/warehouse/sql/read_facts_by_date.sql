-- uses: load_fact_leads, load_fact_touchpoints, load_fact_spend
SELECT CASE WHEN day_key < 20260427 THEN 'before' WHEN day_key <= 20260503 THEN 'week'
            ELSE 'after' END AS range_name,
       table_name, make_date(day_key // 10000, day_key // 100 % 100, 1) AS month_start_date,
       channel_name, count(*) AS row_count,
       min(day_key) AS first_date_key, max(day_key) AS last_date_key,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_inr
FROM (
    SELECT 'fact_leads' AS table_name, created_date_key AS day_key, channel_name,
           commission_inr AS amount
    FROM load_fact_leads
    UNION ALL SELECT 'fact_touchpoints', touch_date_key, channel_name, 0 FROM load_fact_touchpoints
    UNION ALL SELECT 'fact_spend', date_key, channel_name, spend_inr FROM load_fact_spend
)
GROUP BY ALL
