-- Runs of equal group names per seller in (date, obs_id) order, as validity intervals.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (SELECT seller, d, obs_id, group_name FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL AND group_name IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(group_name) OVER w IS NULL OR lag(group_name) OVER w <> group_name THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY seller ORDER BY d, obs_id, group_name)),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY seller ORDER BY d, obs_id, group_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged),
runs AS (
  SELECT seller, run_no, min(group_name) AS group_name, min(d) AS valid_from, count(*) AS row_count
  FROM numbered GROUP BY seller, run_no)
SELECT seller, group_name, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY seller ORDER BY run_no) - INTERVAL 1 DAY AS DATE) AS valid_to,
       row_count
FROM runs
