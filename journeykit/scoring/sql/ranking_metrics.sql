-- ROC-AUC by the rank sum of the positives, and average precision as their mean precision.
-- uses: loaded_leads
WITH ranked AS (
    SELECT score_name, converted_flag AS label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(converted_flag) OVER (PARTITION BY score_name ORDER BY score DESC) AS precision_here
    FROM (UNPIVOT loaded_leads ON total_visits, time_on_site_sec, page_views_per_visit
          INTO NAME score_name VALUE score)
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM (SELECT unnest(['total_visits', 'time_on_site_sec', 'page_views_per_visit']) AS score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
