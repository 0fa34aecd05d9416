-- The true values of what approx_channel_reach estimates.
-- uses: touch_rows
SELECT channel_name, period_type, date_trunc(period_type, touch_day)::DATE AS period_start,
       count(*) AS touch_rows, count(DISTINCT prospect_id) AS reach
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_type FROM touch_rows)
WHERE prospect_id IS NOT NULL AND touch_day IS NOT NULL
GROUP BY ALL
