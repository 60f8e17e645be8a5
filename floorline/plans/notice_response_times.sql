-- Per first notice: the first later day the listing was seen with no row under its floor, and the days it took.
WITH parsed AS (SELECT listing_id, price, suggested_price, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
days AS (
  SELECT listing_id, d, bool_or(coalesce(price < suggested_price, false)) AS any_under
  FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL GROUP BY listing_id, d),
firsts AS (SELECT DISTINCT listing_id, sent_at FROM notice_log WHERE level = 1)
SELECT f.listing_id, f.sent_at, min(dd.d) AS complied_on,
       CAST(date_diff('day', CAST(f.sent_at AS DATE), min(dd.d)) AS INTEGER) AS days_to_comply
FROM firsts f
LEFT JOIN days dd ON dd.listing_id = f.listing_id AND dd.d > CAST(f.sent_at AS DATE) AND NOT dd.any_under
GROUP BY f.listing_id, f.sent_at
