-- uses: channel_attribution
SELECT channel_name,
       (row_number() OVER (ORDER BY total_spend_inr DESC, channel_name))::INT AS spend_rank,
       total_spend_inr, COLUMNS('_roas'), COLUMNS('_cac')
FROM channel_attribution
WHERE is_paid = 1
