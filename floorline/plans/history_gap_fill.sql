-- Dated observations and the own-brand export rows of listing-days without any.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
export AS (
  SELECT DISTINCT listing_id, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d, product_code, product, price, suggested_price, CAST(price - suggested_price AS DECIMAL(18,2)) AS price_diff, link, seller, group_name
  FROM brand_export WHERE brand = 'VOXTRA')
SELECT 'daily' AS source, obs_id, listing_id, d AS obs_date, product_code, product, price, suggested_price, price_diff, link, seller, group_name, loaded_at FROM parsed WHERE d IS NOT NULL
UNION ALL
SELECT 'export', NULL, listing_id, d, product_code, product, price, suggested_price, price_diff, link, seller, group_name, NULL FROM export e
WHERE d IS NOT NULL AND listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.listing_id = e.listing_id AND p.d = e.d)
