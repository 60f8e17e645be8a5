-- Per day: distinct listings, distinct listings under the floor, and the share.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (SELECT * FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL)
SELECT d AS obs_date, count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN price < suggested_price THEN listing_id END) AS under_floor_listings,
       CAST(count(DISTINCT CASE WHEN price < suggested_price THEN listing_id END) AS DOUBLE) / count(DISTINCT listing_id) AS share
FROM r GROUP BY d
