-- uses: loaded_leads
SELECT prospect_id, score, score_rank,
       greatest(1, ceil(10 * (score_rank - 1) / greatest(n - 1, 1)))::INT AS decile
FROM (SELECT prospect_id, time_on_site_sec AS score, count(*) OVER () AS n,
             row_number() OVER (ORDER BY time_on_site_sec DESC, record_no) AS score_rank
      FROM loaded_leads)
