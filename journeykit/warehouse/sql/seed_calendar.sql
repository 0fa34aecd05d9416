-- uses: calendar_days
SELECT date_key, day AS full_date, upper(strftime(day, '%a')) AS day_name,
       (isodow(day) > 5)::INT AS is_weekend,
       date_trunc('week', day)::DATE AS week_start_date,
       date_trunc('month', day)::DATE AS month_start_date,
       month(day)::INT AS month_num, quarter(day)::INT AS quarter_num, year(day)::INT AS year_num,
       (SELECT count(*) FROM crm_leads WHERE lead_created_date = day_text) AS crm_rows
FROM calendar_days
