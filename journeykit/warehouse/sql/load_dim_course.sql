-- uses: prospects
SELECT row_number() OVER (ORDER BY specialization) AS course_key, specialization,
       count(*) AS prospects
FROM prospects
GROUP BY specialization
