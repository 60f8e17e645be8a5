-- Per representative of sellers' newest groups: sellers, distinct clients and distinct listings.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
ranked AS (
  SELECT seller, group_name, row_number() OVER (PARTITION BY seller ORDER BY d DESC, obs_id DESC) AS rn
  FROM dated WHERE seller IS NOT NULL),
latest AS (
  SELECT seller,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) END AS client,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
  FROM ranked WHERE rn = 1)
SELECT l.representative, count(DISTINCT l.seller) AS sellers, count(DISTINCT l.client) AS clients,
       (SELECT count(DISTINCT x.listing_id) FROM dated x JOIN latest y ON x.seller = y.seller
         WHERE y.representative = l.representative AND x.listing_id IS NOT NULL) AS listings
FROM latest l WHERE l.representative IS NOT NULL GROUP BY l.representative
