-- uses: channel_days
SELECT *,
       round(100 * spend_inr / nullif(leads_generated, 0)) / 100 AS cpl_inr,
       round(100 * spend_inr / nullif(enrollments, 0)) / 100 AS cac_inr,
       round(1000000 * revenue_inr / nullif(100 * spend_inr, 0)) / 10000 AS roas
FROM (
    SELECT period_type, period_start,
           CASE grouping(channel_name, channel_group)
                WHEN 1 THEN 'channel' WHEN 2 THEN 'group' ELSE 'all' END AS scope_type,
           coalesce(channel_name, channel_group, 'all') AS scope_name,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend_inr)::DECIMAL(18, 2) AS spend_inr,
           sum(leads_generated)::BIGINT AS leads_generated, sum(enrollments)::BIGINT AS enrollments,
           sum(revenue_inr)::DECIMAL(18, 2) AS revenue_inr
    FROM (SELECT *, date_trunc(period_type, full_date)::DATE AS period_start
          FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM channel_days))
    GROUP BY period_type, period_start, GROUPING SETS (channel_name, channel_group, ())
)
