-- Open streaks with the seller and as-of group of each listing's latest row up to the run date.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
dated AS (SELECT p.* FROM parsed p, run WHERE p.d IS NOT NULL AND p.d <= run.run_date),
scoped AS (SELECT * FROM dated WHERE listing_id IS NOT NULL),
isl AS (
  SELECT *, SUM(CASE WHEN price < suggested_price THEN 0 ELSE 1 END)
              OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM scoped),
top AS (SELECT *, max(island) OVER (PARTITION BY listing_id) AS top_island FROM isl),
streaks AS (
  SELECT listing_id, min(d) AS first_day, count(*) AS streak_days FROM top
  WHERE island = top_island AND price < suggested_price AND price_diff < 0 GROUP BY listing_id),
last_row AS (
  SELECT listing_id, arg_max_null(seller, (d, obs_id)) AS seller, max(d) AS last_d FROM scoped GROUP BY listing_id),
attributed AS (
  SELECT s.*, l.seller,
         (SELECT arg_max(k.group_name, (k.d, k.obs_id)) FROM dated k
           WHERE k.seller = l.seller AND k.group_name IS NOT NULL AND k.d <= l.last_d) AS filled_group
  FROM streaks s JOIN last_row l USING (listing_id))
SELECT listing_id, first_day, streak_days, seller, filled_group,
       CASE WHEN strpos(filled_group, '-') > 0 THEN substr(filled_group, 1, strpos(filled_group, '-') - 1) ELSE filled_group END AS client,
       CASE WHEN strpos(filled_group, '-') > 0 THEN substr(filled_group, strpos(filled_group, '-') + 1) END AS representative
FROM attributed
