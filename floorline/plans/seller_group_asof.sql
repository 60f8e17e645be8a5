-- As-of group per dated row: latest same-seller known group on or before its date, ties to higher obs_id.
WITH parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE)
    END AS d
  FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
known AS (
  SELECT seller, d, arg_max(group_name, obs_id) AS g
  FROM dated WHERE seller IS NOT NULL AND group_name IS NOT NULL GROUP BY seller, d)
SELECT o.obs_id, o.seller, o.d AS obs_date, k.g AS filled_group
FROM dated o ASOF LEFT JOIN known k ON o.seller = k.seller AND o.d >= k.d
