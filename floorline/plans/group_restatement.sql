-- History with each seller's known group rewritten to its newest group where both are known.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
ranked AS (
  SELECT seller, group_name, row_number() OVER (PARTITION BY seller ORDER BY d DESC, obs_id DESC) AS rn
  FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL),
latest AS (SELECT seller, group_name AS latest_group FROM ranked WHERE rn = 1)
SELECT o.obs_id, o.listing_id, o.obs_date, o.product_code, o.product, o.price, o.suggested_price, o.price_diff, o.link, o.seller,
       CASE WHEN o.group_name IS NOT NULL AND l.latest_group IS NOT NULL AND o.group_name <> l.latest_group
            THEN l.latest_group ELSE o.group_name END AS group_name,
       o.loaded_at
FROM observations o LEFT JOIN latest l ON o.seller = l.seller
