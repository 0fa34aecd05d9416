SELECT DISTINCT record_no, violation, campaign_id, spend_date, impressions, ad_clicks, cost_inr
FROM (
    SELECT *, unnest([if(list_count([impressions, ad_clicks, cost_inr]) < 3, 'null_measure', NULL),
                      if(least(impressions, ad_clicks, cost_inr) < 0, 'negative_measure', NULL),
                      if(ad_clicks > impressions, 'clicks_over_impressions', NULL)]) AS violation
    FROM ad_spend
)
WHERE violation IS NOT NULL
