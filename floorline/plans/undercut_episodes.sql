-- Runs of product days under the floor, with the sellers who began them.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
o AS (SELECT *, price < suggested_price AS under FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL AND price IS NOT NULL AND suggested_price IS NOT NULL),
days AS (SELECT product_code, d, bool_or(under) AS under FROM o GROUP BY ALL),
runs AS (SELECT *, count(*) FILTER (NOT under) OVER (PARTITION BY product_code ORDER BY d) AS run FROM days),
spans AS (SELECT product_code, run, min(d) AS first_day, max(d) AS last_day, count(*) AS days FROM runs WHERE under GROUP BY ALL),
began AS (SELECT s.*, (SELECT list_sort(list(DISTINCT seller)) FROM o WHERE o.product_code = s.product_code AND o.d = s.first_day AND under) AS starters FROM spans s)
SELECT b.product_code, first_day, last_day, days, starters, count(DISTINCT seller) - len(starters) AS followers, min(price) AS lowest_price
FROM began b JOIN o ON o.product_code = b.product_code AND o.d BETWEEN first_day AND last_day AND under
GROUP BY b.product_code, first_day, last_day, days, starters
