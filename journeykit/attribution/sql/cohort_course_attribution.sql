-- uses: weighted_touches
SELECT *, (row_number() OVER (PARTITION BY cohort_month, specialization
                              ORDER BY pb_revenue DESC, channel_name))::INT AS pb_rank
FROM (
    SELECT date_trunc('month', l.created_day)::DATE AS cohort_month, l.specialization, t.channel_name,
           count(DISTINCT prospect_id) AS leads_touched,
           count(DISTINCT prospect_id) FILTER (l.converted_flag = 1) AS enrollments_touched,
           round(sum(ft * revenue), 2)::DECIMAL(18, 2) AS ft_revenue,
           round(sum(lt * revenue), 2)::DECIMAL(18, 2) AS lt_revenue,
           round(sum(lin * revenue), 2)::DECIMAL(18, 2) AS lin_revenue,
           round(sum(pb * revenue), 2)::DECIMAL(18, 2) AS pb_revenue
    FROM weighted_touches t JOIN loaded_leads l USING (prospect_id)
    GROUP BY ALL
)
