-- Own-brand export rows at every price, dated, with derived difference, distinct.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM brand_export WHERE brand = 'VOXTRA')
SELECT DISTINCT listing_id, d AS obs_date, product_code, product, price, suggested_price,
       CAST(price - suggested_price AS DECIMAL(18,2)) AS price_diff, link, seller, group_name
FROM parsed WHERE d IS NOT NULL
