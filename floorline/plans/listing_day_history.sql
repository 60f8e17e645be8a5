-- Of each listing and day the row stored last.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT obs_id, listing_id, d AS obs_date, product_code, product, price, suggested_price, price_diff, link, seller, group_name, loaded_at
FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, d ORDER BY loaded_at DESC NULLS LAST, obs_id DESC) = 1
