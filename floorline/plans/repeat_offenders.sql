-- Per seller: first notices, how many were followed by compliance, and how many fell under the floor again within 7 days.
WITH parsed AS (SELECT obs_id, listing_id, seller, price, suggested_price, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
days AS (
  SELECT listing_id, d, bool_or(coalesce(price < suggested_price, false)) AS any_under
  FROM dated WHERE listing_id IS NOT NULL GROUP BY listing_id, d),
firsts AS (SELECT DISTINCT listing_id, sent_at FROM notice_log WHERE level = 1),
resp AS (
  SELECT f.listing_id, f.sent_at,
         (SELECT min(dd.d) FROM days dd
          WHERE dd.listing_id = f.listing_id AND dd.d > CAST(f.sent_at AS DATE) AND NOT dd.any_under) AS complied_on
  FROM firsts f),
rel AS (
  SELECT r.*,
         (SELECT min(dd.d) FROM days dd
          WHERE dd.listing_id = r.listing_id AND dd.d > r.complied_on AND dd.any_under) AS next_under
  FROM resp r),
att AS (
  SELECT f.listing_id, f.sent_at,
         (SELECT p.seller FROM dated p
          WHERE p.listing_id = f.listing_id AND p.d <= CAST(f.sent_at AS DATE)
          ORDER BY p.d DESC, p.obs_id DESC LIMIT 1) AS seller
  FROM firsts f)
SELECT a.seller, count(*) AS notices, count(r.complied_on) AS complied,
       count(*) FILTER (WHERE date_diff('day', r.complied_on, r.next_under) <= 7) AS relapsed
FROM rel r JOIN att a ON a.listing_id = r.listing_id AND a.sent_at = r.sent_at
GROUP BY a.seller
