-- uses: prospects, load_dim_campaign
SELECT p.*, d.campaign_id
FROM prospects p
LEFT JOIN load_dim_campaign d ON d.campaign_id = p.campaign_tag
WHERE fault IS NULL
