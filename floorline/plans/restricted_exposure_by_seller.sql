-- Restricted listings, listing-days and first/last day per seller.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM restricted_observations)
SELECT seller, count(DISTINCT listing_id) AS listings, count(DISTINCT (listing_id, d)) AS listing_days,
       min(d) AS first_seen, max(d) AS last_seen
FROM parsed
WHERE d IS NOT NULL AND seller IS NOT NULL AND listing_id IS NOT NULL AND starts_with(product, '(RESTRITOS)')
GROUP BY seller
