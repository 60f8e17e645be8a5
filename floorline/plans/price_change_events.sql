-- Price changes between consecutive clean days (one price that day) of each listing.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
days AS (
  SELECT listing_id, d, min(price) AS price FROM parsed
  WHERE d IS NOT NULL AND listing_id IS NOT NULL AND price IS NOT NULL
  GROUP BY listing_id, d HAVING count(DISTINCT price) = 1),
seq AS (
  SELECT listing_id, d, lag(d) OVER w AS prev_date, lag(price) OVER w AS prev_price, price
  FROM days WINDOW w AS (PARTITION BY listing_id ORDER BY d))
SELECT listing_id, d AS obs_date, prev_date, prev_price, price FROM seq WHERE prev_price <> price
