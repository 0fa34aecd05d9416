-- uses: early_touches, loaded_touches
WITH stored_leads AS (
    SELECT prospect_id, record_no, max_stage_key, 1 AS lead_load FROM early_leads
    UNION ALL
    SELECT prospect_id, record_no, max_stage_key, 2
    FROM loaded_leads ANTI JOIN early_leads USING (prospect_id)
), stored_touches AS (
    SELECT prospect_id, received_at, 1 AS load_no FROM early_touches
    UNION ALL
    SELECT prospect_id, received_at, 2
    FROM loaded_touches ANTI JOIN early_touches USING (prospect_id, touch_seq)
)
SELECT record_no AS lead_key, prospect_id, record_no, max_stage_key, lead_load,
       count(*) FILTER (load_no = 1) AS touches_load_1,
       count(*) FILTER (load_no = 2) AS touches_load_2,
       count(*) FILTER (load_no = 2 AND received_at < '2026-05-01') AS adopted_touches
FROM stored_leads LEFT JOIN stored_touches USING (prospect_id)
GROUP BY ALL
