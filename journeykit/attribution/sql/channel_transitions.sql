-- uses: weighted_touches
SELECT from_channel, to_channel, count(*) AS moves, sum(converted_flag)::BIGINT AS enrolled_moves
FROM (
    SELECT converted_flag, channel_name AS from_channel,
           lead(channel_name) OVER (PARTITION BY prospect_id ORDER BY touch_seq) AS to_channel
    FROM weighted_touches
    UNION ALL
    SELECT converted_flag, NULL, channel_name FROM weighted_touches WHERE place = 1
)
GROUP BY ALL
