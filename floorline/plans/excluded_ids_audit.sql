-- Each listed bad id: times listed, matching rows, last parsed day seen, and whether it matches.
WITH ids AS (SELECT listing_id, count(*) AS entries FROM excluded_listings GROUP BY listing_id),
hits AS (
  SELECT o.listing_id, count(*) AS n, max(CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END) AS last_seen
  FROM observations o WHERE o.listing_id IN (SELECT listing_id FROM ids) GROUP BY o.listing_id)
SELECT i.listing_id, i.entries, coalesce(h.n, 0) AS observations, h.last_seen, coalesce(h.n, 0) > 0 AS matched
FROM ids i LEFT JOIN hits h USING (listing_id)
