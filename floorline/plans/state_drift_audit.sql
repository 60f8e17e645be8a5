-- Upstream violation state compared with the state derived from history.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
scoped AS (SELECT p.* FROM parsed p, run WHERE p.d IS NOT NULL AND p.listing_id IS NOT NULL AND p.d <= run.run_date),
isl AS (
  SELECT *, SUM(CASE WHEN price < suggested_price THEN 0 ELSE 1 END)
              OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM scoped),
top AS (SELECT *, max(island) OVER (PARTITION BY listing_id) AS top_island FROM isl),
derived AS (
  SELECT listing_id, min(d) AS first_day, count(*) AS streak_days FROM top
  WHERE island = top_island AND price < suggested_price AND price_diff < 0 GROUP BY listing_id),
up_rows AS (
  SELECT DISTINCT listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS fd, streak_days FROM violation_state WHERE listing_id IS NOT NULL),
up AS (
  SELECT listing_id, count(*) AS versions, min(fd) AS fd, min(streak_days) AS sd
  FROM up_rows WHERE fd IS NOT NULL GROUP BY listing_id)
SELECT coalesce(u.listing_id, v.listing_id) AS listing_id,
       CASE WHEN u.versions = 1 THEN u.fd END AS upstream_first_day,
       CASE WHEN u.versions = 1 THEN u.sd END AS upstream_streak_days,
       v.first_day AS derived_first_day, v.streak_days AS derived_streak_days,
       CASE WHEN u.versions > 1 THEN 'conflicting'
            WHEN v.listing_id IS NULL THEN 'upstream_only'
            WHEN u.listing_id IS NULL THEN 'derived_only'
            WHEN u.fd = v.first_day AND u.sd = v.streak_days THEN 'match'
            ELSE 'differs' END AS status
FROM up u FULL OUTER JOIN derived v ON u.listing_id = v.listing_id
