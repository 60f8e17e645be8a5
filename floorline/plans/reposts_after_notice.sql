-- Noticed listings followed by new listings of the same seller and product.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
l AS (
  SELECT listing_id, min(d) AS first_day, max(d) AS last_day, arg_max(seller, (d, obs_id)) AS seller, arg_max(product_code, (d, obs_id)) AS product_code,
         bool_or(coalesce(price < suggested_price, false)) AS under
  FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL AND seller IS NOT NULL GROUP BY listing_id),
n AS (SELECT listing_id, CAST(min(sent_at) AS DATE) AS notice_day FROM notice_log WHERE level = 1 GROUP BY listing_id)
SELECT a.listing_id, notice_day, a.last_day, a.seller, a.product_code, count(*) AS reposts, arg_min(b.listing_id, (b.first_day, b.listing_id)) AS next_listing_id,
       min(b.first_day) AS next_day, arg_min(b.under, (b.first_day, b.listing_id)) AS next_under_floor
FROM l a JOIN n USING (listing_id) JOIN l b ON a.seller = b.seller AND a.product_code = b.product_code AND b.first_day > greatest(notice_day, a.last_day)
GROUP BY ALL
