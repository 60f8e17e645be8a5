-- First and last day, distinct days, span and restricted flag per listing.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations)
SELECT listing_id, min(d) AS first_seen, max(d) AS last_seen, count(DISTINCT d) AS days_seen,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS span_days,
       bool_or(coalesce(starts_with(product, '(RESTRITOS)'), false)) AS restricted
FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL GROUP BY listing_id
