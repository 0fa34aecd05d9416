-- uses: rank_leads_into_deciles
SELECT * EXCLUDE (rate), rate / 100 AS conversion_rate_pct,
       (sum(leads) OVER so_far)::BIGINT AS cum_leads,
       (sum(conversions) OVER so_far)::BIGINT AS cum_conversions,
       round_even(10000 * sum(conversions) OVER so_far / nullif(sum(conversions) OVER (), 0), 0) / 100
           AS cum_capture_rate_pct,
       round_even(rate * sum(leads) OVER () / nullif(100 * sum(conversions) OVER (), 0), 0) / 100
           AS decile_lift
FROM (
    SELECT decile, count(*) AS leads, sum(converted_flag)::BIGINT AS conversions,
           min(score)::DOUBLE AS min_score, max(score)::DOUBLE AS max_score,
           round_even(10000 * conversions / leads, 0) AS rate
    FROM rank_leads_into_deciles JOIN loaded_leads USING (prospect_id)
    GROUP BY decile
)
WINDOW so_far AS (ORDER BY decile)
