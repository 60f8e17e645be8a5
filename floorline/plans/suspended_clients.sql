-- Addresses with a second notice for a listing that is in breach at the end of the latest observed day.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT CAST(max(d) + 1 AS TIMESTAMP) AS ts FROM parsed),
starts AS (SELECT listing_id, min(CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END) AS start FROM (FROM violation_state UNION ALL FROM restricted_state) GROUP BY listing_id),
hits AS (SELECT n.* FROM notice_log n JOIN starts s ON n.listing_id = s.listing_id, run WHERE level = 2 AND sent_at >= CAST(start AS TIMESTAMP) AND sent_at <= ts)
SELECT recipient, coalesce((SELECT list_sort(list(DISTINCT client_slug)) FROM recipients r WHERE r.recipient = h.recipient), []) AS client_slugs,
       min(sent_at) AS suspended_since, count(DISTINCT listing_id) AS listings
FROM hits h GROUP BY recipient
