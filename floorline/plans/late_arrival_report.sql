-- Per day: rows, rows stored a day or more late, and the greatest lag in days.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (SELECT d, CAST(CAST(loaded_at AS DATE) - d AS INTEGER) AS lag FROM parsed WHERE d IS NOT NULL)
SELECT d AS obs_date, count(*) AS row_count, count(*) FILTER (WHERE lag >= 1) AS late_rows, max(lag) AS max_lag_days
FROM r GROUP BY d
