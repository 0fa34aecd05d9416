-- uses: loaded_touches
WITH journeys AS (
    SELECT prospect_id, count(*) AS n,
           string_agg(channel_name, ' > ' ORDER BY touch_seq)
               FILTER (channel_name IS DISTINCT FROM previous) AS path
    FROM (SELECT *, lag(channel_name) OVER (PARTITION BY prospect_id ORDER BY touch_seq) AS previous
          FROM loaded_touches)
    GROUP BY ALL
)
SELECT if(n > 99, '(overlong)', coalesce(path, '(no touch)')) AS journey_path,
       count(*) AS leads, coalesce(sum(n), 0)::BIGINT AS touches,
       sum(converted_flag)::BIGINT AS enrollments,
       coalesce(sum(commission_inr), 0)::DECIMAL(18, 2) AS revenue_inr,
       round(10000 * enrollments / leads) / 100 AS conversion_rate_pct
FROM loaded_leads LEFT JOIN journeys USING (prospect_id)
GROUP BY journey_path
