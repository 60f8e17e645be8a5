-- Per seller and month: rows under the floor, their listings, and the mean and worst relative gap.
WITH parsed AS (SELECT listing_id, seller, price, suggested_price, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT seller, strftime(d, '%Y-%m') AS obs_month,
       count(*) AS under_floor_rows,
       count(DISTINCT listing_id) AS listings,
       avg(CAST(suggested_price - price AS DOUBLE) / CAST(suggested_price AS DOUBLE)) AS mean_gap,
       max(CAST(suggested_price - price AS DOUBLE) / CAST(suggested_price AS DOUBLE)) AS max_gap
FROM parsed
WHERE d IS NOT NULL AND seller IS NOT NULL AND price < suggested_price AND suggested_price > 0
GROUP BY 1, 2
