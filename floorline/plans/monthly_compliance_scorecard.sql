-- Distinct listings and listing-days under the floor per month at three levels.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
known AS (SELECT seller, d, arg_max(group_name, obs_id) AS g FROM dated WHERE seller IS NOT NULL AND group_name IS NOT NULL GROUP BY seller, d),
rows AS (
  SELECT o.listing_id, o.d, strftime(o.d, '%Y-%m') AS obs_month, coalesce(o.price < o.suggested_price, false) AS under,
         split_part(k.g, '-', 1) AS client, CASE WHEN contains(k.g, '-') THEN substr(k.g, instr(k.g, '-') + 1) END AS representative
  FROM dated o ASOF LEFT JOIN known k ON o.seller = k.seller AND o.d >= k.d
  WHERE o.listing_id IS NOT NULL AND NOT coalesce(starts_with(o.product, '(NÃO MONITORADO)'), false)),
levels AS (
  SELECT 'client' AS level, * FROM rows
  UNION ALL SELECT 'representative', * REPLACE (NULL AS client) FROM rows
  UNION ALL SELECT 'month', * REPLACE (NULL AS client, NULL AS representative) FROM rows)
SELECT level, obs_month, representative, client, count(DISTINCT listing_id) AS listings, count(DISTINCT listing_id) FILTER (under) AS under_listings,
       count(DISTINCT (listing_id, d)) AS listing_days, count(DISTINCT (listing_id, d)) FILTER (under) AS under_days
FROM levels GROUP BY level, obs_month, representative, client
