-- Open streak per listing at the latest date: violation rows of the listing's highest island.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
scoped AS (SELECT p.* FROM parsed p, run WHERE p.d IS NOT NULL AND p.listing_id IS NOT NULL AND p.d <= run.run_date),
isl AS (
  SELECT *, SUM(CASE WHEN price < suggested_price THEN 0 ELSE 1 END)
              OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM scoped),
top AS (SELECT *, max(island) OVER (PARTITION BY listing_id) AS top_island FROM isl)
SELECT listing_id, min(d) AS first_day, count(*) AS streak_days
FROM top
WHERE island = top_island AND price < suggested_price AND price_diff < 0
GROUP BY listing_id
