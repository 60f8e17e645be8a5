-- Rows under the floor with a negative stored difference, with their island.
WITH parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE)
    END AS d
  FROM observations),
flagged AS (
  SELECT *, CASE WHEN price < suggested_price THEN 1 ELSE 0 END AS irregular FROM parsed WHERE d IS NOT NULL),
isl AS (
  SELECT *, SUM(1 - irregular) OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged)
SELECT obs_id, listing_id, d AS obs_date, CAST(island AS BIGINT) AS island
FROM isl WHERE irregular = 1 AND price_diff < 0
