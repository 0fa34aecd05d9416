-- uses: loaded_touches
SELECT prospect_id, touch_seq, touch_date_key, row_number() OVER by_day AS new_seq,
       (touch_day - lag(touch_day) OVER by_day)::INT AS days_since_previous
FROM loaded_touches
WINDOW by_day AS (PARTITION BY prospect_id ORDER BY touch_day, touch_seq)
