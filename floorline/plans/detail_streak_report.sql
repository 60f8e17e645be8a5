-- Detail report: historical streaks with lenient client/representative split, unmonitored and
-- excluded listings dropped (NULL ids kept), tagged restricted or unrestricted.
WITH parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE)
    END AS d
  FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
flagged AS (SELECT *, CASE WHEN price < suggested_price THEN 1 ELSE 0 END AS irregular FROM dated),
isl AS (
  SELECT *, SUM(1 - irregular) OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged),
known AS (
  SELECT seller, d, arg_max(group_name, obs_id) AS g
  FROM dated WHERE seller IS NOT NULL AND group_name IS NOT NULL GROUP BY seller, d),
filled AS (
  SELECT i.*, k.g AS filled_group FROM isl i ASOF LEFT JOIN known k ON i.seller = k.seller AND i.d >= k.d),
streaks AS (
  SELECT listing_id, product_code, product, price, suggested_price, price_diff, link, seller, filled_group,
         MIN(d) AS first_day, MAX(d) AS last_day, COUNT(*) AS streak_days
  FROM filled WHERE irregular = 1 AND price_diff < 0
  GROUP BY listing_id, island, product_code, product, price, suggested_price, price_diff, link, seller, filled_group)
SELECT CASE WHEN starts_with(product, '(RESTRITOS)') THEN 'restricted' ELSE 'unrestricted' END AS category,
       product_code, product, price, suggested_price, price_diff, link, seller,
       CASE WHEN strpos(filled_group, '-') > 0 THEN substr(filled_group, 1, strpos(filled_group, '-') - 1) ELSE filled_group END AS client,
       CASE WHEN strpos(filled_group, '-') > 0 THEN substr(filled_group, strpos(filled_group, '-') + 1) END AS representative,
       first_day, last_day, streak_days, listing_id
FROM streaks
WHERE NOT coalesce(starts_with(product, '(NÃO MONITORADO)'), false)
  AND (listing_id IS NULL OR listing_id NOT IN (SELECT listing_id FROM excluded_listings WHERE listing_id IS NOT NULL))
