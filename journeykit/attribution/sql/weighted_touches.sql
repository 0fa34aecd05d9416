-- Every loaded touch with its place in the journey and its four weights as exact decimals.
-- uses: loaded_touches
SELECT *, (place = 1)::INT AS ft, (place = n)::INT AS lt,
       round(1000000 / n)::INT * 0.000001::DECIMAL(20, 6) AS lin,
       CASE WHEN n < 3 THEN lin
            WHEN place IN (1, n) THEN 0.4
            ELSE round(200000 / (n - 2))::INT * 0.000001 END AS pb
FROM (SELECT *, row_number() OVER (PARTITION BY prospect_id ORDER BY touch_seq) AS place,
             count(*) OVER (PARTITION BY prospect_id) AS n
      FROM loaded_touches)
