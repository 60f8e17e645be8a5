-- Latest day, per lenient (client, representative): listings and listings under the floor.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (
  SELECT *,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) ELSE group_name END AS client,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
  FROM parsed
  WHERE d = (SELECT max(d) FROM parsed) AND listing_id IS NOT NULL
    AND NOT coalesce(starts_with(product, '(NÃO MONITORADO)'), false))
SELECT client, representative, count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN price < suggested_price THEN listing_id END) AS under_floor_listings
FROM r GROUP BY client, representative
