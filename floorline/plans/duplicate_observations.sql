-- Listing-days stored more than once: rows, distinct versions (date as text, NULLs equal), distinct prices.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT listing_id, d AS obs_date, count(*) AS row_count,
       count(DISTINCT (obs_date, product_code, product, price, suggested_price, price_diff, link, seller, group_name)) AS versions,
       count(DISTINCT price) AS prices
FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL
GROUP BY listing_id, d HAVING count(*) >= 2
