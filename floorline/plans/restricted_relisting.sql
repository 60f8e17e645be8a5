-- Restricted listings back on sale after missing snapshot days: last day before the gap, day of return, days missed.
WITH parsed AS (SELECT listing_id, product, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM restricted_observations),
snaps AS (SELECT d, row_number() OVER (ORDER BY d) AS snap_no FROM (SELECT DISTINCT d FROM parsed WHERE d IS NOT NULL)),
on_sale AS (SELECT DISTINCT listing_id, d FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL AND starts_with(product, '(RESTRITOS)')),
seq AS (
  SELECT o.listing_id, o.d, s.snap_no,
         lag(o.d) OVER (PARTITION BY o.listing_id ORDER BY s.snap_no) AS prev_d,
         lag(s.snap_no) OVER (PARTITION BY o.listing_id ORDER BY s.snap_no) AS prev_snap
  FROM on_sale o JOIN snaps s ON o.d = s.d)
SELECT listing_id, prev_d AS last_seen_before, d AS returned_on, CAST(snap_no - prev_snap - 1 AS BIGINT) AS missed_snapshots
FROM seq
WHERE snap_no - prev_snap - 1 >= 1
