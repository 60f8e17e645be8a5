-- Latest day, per product code: listings, under-floor listings, lowest such price, deepest gap.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (
  SELECT *, (price < suggested_price AND suggested_price > 0) AS under
  FROM parsed WHERE d = (SELECT max(d) FROM parsed) AND listing_id IS NOT NULL)
SELECT product_code, count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN under THEN listing_id END) AS under_floor_listings,
       min(CASE WHEN under THEN price END) AS min_price,
       max(CASE WHEN under THEN CAST(suggested_price - price AS DOUBLE) / CAST(suggested_price AS DOUBLE) END) AS max_gap
FROM r GROUP BY product_code
