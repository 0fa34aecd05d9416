-- uses: loaded_touches
SELECT prospect_id, f.touch_date_key AS first_touch_date_key,
       min(t.touch_date_key) AS earliest_date_key,
       count(*) FILTER (t.touch_day < f.touch_day) AS earlier_touches, count(*) AS total_touches
FROM loaded_touches f JOIN loaded_touches t USING (prospect_id)
WHERE f.touch_seq = 1
GROUP BY ALL
HAVING earlier_touches > 0
