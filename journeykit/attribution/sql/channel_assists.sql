-- uses: weighted_touches
SELECT assist_channel, closing_channel, count(*) AS leads, sum(opened)::BIGINT AS opened_leads,
       sum(assists)::BIGINT AS assist_touches, sum(converted_flag)::BIGINT AS enrollments,
       sum(revenue)::DECIMAL(18, 2) AS revenue_inr
FROM (
    SELECT a.prospect_id, a.converted_flag, a.revenue, a.channel_name AS assist_channel,
           c.channel_name AS closing_channel, max(a.ft) AS opened, count(*) AS assists
    FROM weighted_touches a JOIN weighted_touches c USING (prospect_id)
    WHERE a.lt = 0 AND c.lt = 1
    GROUP BY ALL
)
GROUP BY ALL
