-- uses: prospects
SELECT prospect_id, record_no, lead_number, channel_name, campaign_tag, specialization, lead_origin,
       current_occupation, city, last_activity, total_visits, time_on_site_sec, page_views_per_visit
FROM prospects
