-- uses: channel_attribution
SELECT channel_name, COLUMNS('_revenue'),
       (greatest(*COLUMNS('_revenue')) - least(*COLUMNS('_revenue')))::DECIMAL(18, 2)
           AS model_spread_inr
FROM channel_attribution
