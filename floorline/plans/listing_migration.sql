-- Restricted listings whose seller changes between consecutive days on which they appear.
WITH parsed AS (SELECT obs_id, listing_id, seller, product, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM restricted_observations),
last_rows AS (
  SELECT listing_id, d, seller,
         row_number() OVER (PARTITION BY listing_id, d ORDER BY obs_id DESC) AS rn
  FROM parsed
  WHERE d IS NOT NULL AND listing_id IS NOT NULL AND starts_with(product, '(RESTRITOS)')),
days AS (SELECT listing_id, d, seller FROM last_rows WHERE rn = 1 AND seller IS NOT NULL),
seq AS (
  SELECT listing_id,
         lag(seller) OVER (PARTITION BY listing_id ORDER BY d) AS previous_seller,
         lag(d) OVER (PARTITION BY listing_id ORDER BY d) AS last_seen_before,
         seller, d AS seen_on
  FROM days)
SELECT listing_id, previous_seller, last_seen_before, seller, seen_on,
       CAST(date_diff('day', last_seen_before, seen_on) AS INTEGER) AS gap_days
FROM seq
WHERE previous_seller IS NOT NULL AND previous_seller <> seller
