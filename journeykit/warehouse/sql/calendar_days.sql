-- The days of the calendar, each with the only text that names it.
SELECT day::DATE AS day, strftime(day, '%Y-%m-%d') AS day_text, strftime(day, '%Y%m%d')::INT AS date_key
FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
