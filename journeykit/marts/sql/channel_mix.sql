-- uses: loaded_leads
SELECT channel_name, is_paid, count(*) AS leads, sum(converted_flag)::BIGINT AS enrollments,
       round(1000 * enrollments / leads) / 10 AS conv_rate_pct
FROM loaded_leads
GROUP BY channel_name, is_paid
