-- Each seller's latest date and the group of its latest row (highest obs_id that day).
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
ranked AS (
  SELECT seller, d, group_name, row_number() OVER (PARTITION BY seller ORDER BY d DESC, obs_id DESC) AS rn
  FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL)
SELECT seller, d AS latest_date, group_name AS latest_group FROM ranked WHERE rn = 1
