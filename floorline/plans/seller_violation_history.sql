-- Per seller: listings, violating listings, violation rows, streaks and the longest streak.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
r AS (SELECT * FROM parsed WHERE d IS NOT NULL AND seller IS NOT NULL AND listing_id IS NOT NULL),
isl AS (
  SELECT *, SUM(CASE WHEN price < suggested_price THEN 0 ELSE 1 END)
              OVER (PARTITION BY listing_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island,
         (price < suggested_price AND price_diff < 0) AS v
  FROM r),
streaks AS (SELECT seller, listing_id, island, count(*) AS n FROM isl WHERE v GROUP BY seller, listing_id, island),
base AS (SELECT seller, count(DISTINCT listing_id) AS listings FROM r GROUP BY seller)
SELECT b.seller, b.listings,
       (SELECT count(DISTINCT listing_id) FROM streaks s WHERE s.seller = b.seller) AS violating_listings,
       CAST(coalesce((SELECT sum(n) FROM streaks s WHERE s.seller = b.seller), 0) AS BIGINT) AS violation_rows,
       (SELECT count(*) FROM streaks s WHERE s.seller = b.seller) AS streaks,
       CAST(coalesce((SELECT max(n) FROM streaks s WHERE s.seller = b.seller), 0) AS BIGINT) AS longest_streak
FROM base b
