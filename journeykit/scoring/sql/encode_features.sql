-- uses: scoring_dataset
WITH marked AS (
    SELECT d.*, l.created_day < '2026-06-01' AS fits
    FROM scoring_dataset d JOIN loaded_leads l USING (prospect_id)
), filled AS (
    SELECT prospect_id, name, fits,
           coalesce(x, median(x) FILTER (fits) OVER (PARTITION BY name), 0) AS x
    FROM marked UNPIVOT INCLUDE NULLS
         (x FOR name IN (total_visits, time_on_site_sec, page_views_per_visit))
)
SELECT prospect_id, name AS feature_name,
       (x - mean) / if(deviation < 1e-12, 1, deviation) AS feature_value
FROM filled
JOIN (SELECT name, avg(x) AS mean, stddev_pop(x) AS deviation FROM filled WHERE fits GROUP BY ALL)
     USING (name)
UNION ALL
SELECT prospect_id, name || '_' || category, 1
FROM marked UNPIVOT (category FOR name IN (lead_origin, current_occupation, city, last_activity,
                                           channel_name, specialization))
QUALIFY bool_or(fits) OVER (PARTITION BY name, category)
