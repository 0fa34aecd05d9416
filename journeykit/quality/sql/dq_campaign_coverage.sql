-- uses: loaded_leads
SELECT l.channel_name, is_paid, count(*) AS leads,
       count(*) FILTER (campaign_id NOT IN ('(unmapped)', '(none)')) AS resolved_leads,
       count(*) FILTER (campaign_id = '(unmapped)') AS unmapped_leads,
       count(*) FILTER (campaign_id = '(none)') AS none_leads,
       count(*) FILTER (campaign_id IS NULL) AS unknown_leads,
       count(*) FILTER (campaign_id NOT IN ('(unmapped)', '(none)') AND c.channel_name <> l.channel_name)
           AS other_channel_leads,
       coalesce(sum(commission_inr) FILTER (coalesce(campaign_id, '(unmapped)') = '(unmapped)'), 0)
           ::DECIMAL(18, 2) AS unresolved_revenue_inr
FROM loaded_leads l LEFT JOIN load_dim_campaign c USING (campaign_id)
GROUP BY ALL
