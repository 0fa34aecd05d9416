-- uses: source_channels
SELECT source_norm, channel_name, channel_group, is_paid, utm_medium, matched,
       count(*) FILTER (in_crm) AS crm_rows,
       count(*) FILTER (NOT in_crm) AS touch_rows,
       count(*) FILTER (r.utm_source <> source_norm) AS noisy_rows
FROM (SELECT utm_source, true AS in_crm FROM crm_leads
      UNION ALL SELECT utm_source, false FROM touchpoints) r
JOIN source_channels s ON s.utm_source IS NOT DISTINCT FROM r.utm_source
GROUP BY ALL
