-- Each product's floors with first and last day seen, rows and distinct listings.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT product_code, suggested_price, min(d) AS first_seen, max(d) AS last_seen, count(*) AS row_count,
       count(DISTINCT listing_id) AS listings
FROM parsed WHERE d IS NOT NULL AND suggested_price IS NOT NULL GROUP BY product_code, suggested_price
