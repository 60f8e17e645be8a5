-- Consecutive snapshot days ending at the latest date on which each restricted listing appears.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM restricted_observations),
run AS (SELECT max(d) AS run_date FROM parsed),
days AS (SELECT DISTINCT p.listing_id, p.d FROM parsed p, run WHERE p.d IS NOT NULL AND p.listing_id IS NOT NULL AND p.d <= run.run_date),
snap AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM days)),
present AS (SELECT days.listing_id, snap.n FROM days JOIN snap USING (d)),
last_gap AS (
  -- latest snapshot index at which the listing is absent, per listing present on the run date
  SELECT l.listing_id,
         (SELECT max(s.n) FROM snap s WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.listing_id = l.listing_id AND p.n = s.n)) AS gap
  FROM (SELECT DISTINCT listing_id FROM days, run WHERE days.d = run.run_date) l)
SELECT g.listing_id, (SELECT d FROM snap WHERE n = coalesce(g.gap, 0) + 1) AS first_day,
       CAST((SELECT max(n) FROM snap) - coalesce(g.gap, 0) AS BIGINT) AS streak_days
FROM last_gap g
