-- uses: loaded_leads
WITH outcomes AS (
    SELECT converted_flag AS truth, (time_on_site_sec >= 600)::INT AS guess FROM loaded_leads
), classes AS (
    SELECT k::VARCHAR AS row_name,
           (SELECT coalesce(avg((truth = k)::INT), 0) FROM outcomes WHERE guess = k) AS p,
           (SELECT coalesce(avg((guess = k)::INT), 0) FROM outcomes WHERE truth = k) AS r,
           (SELECT count(*) FROM outcomes WHERE truth = k) AS n
    FROM (VALUES (0), (1)) AS labels(k)
), scored AS (
    SELECT row_name, p, r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n FROM classes
)
SELECT row_name, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support,
       (SELECT coalesce(avg((truth = guess)::INT), 0) FROM outcomes) AS accuracy
FROM (
    FROM scored
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM scored
    UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
                     sum(f * n) / greatest(sum(n), 1), sum(n) FROM scored
)
