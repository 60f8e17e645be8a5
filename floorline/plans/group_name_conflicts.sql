-- Seller-days with two or more distinct group names.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT seller, d AS obs_date, list_sort(list(DISTINCT group_name)) AS groups, count(*) AS row_count
FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL AND group_name IS NOT NULL
GROUP BY seller, d HAVING count(DISTINCT group_name) >= 2
