SELECT *, greatest(-2, least(2, time_z)) AS clipped_z
FROM (
    SELECT *, (time_on_site_sec - avg(time_on_site_sec) OVER ())
              / coalesce(nullif(stddev_pop(time_on_site_sec) OVER (), 0), 1) AS time_z
    FROM (SELECT DISTINCT record_no, prospect_id,
                 coalesce(total_time_spent_on_website, 0) AS time_on_site_sec
          FROM lead_profiles)
)
