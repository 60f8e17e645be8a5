-- Notices due at midnight after the latest observed day: level 1 with no first notice since the
-- streak started, level 2 when the first notice is 48 hours old and no second one was sent.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT CAST(max(d) + 1 AS TIMESTAMP) AS ts FROM parsed),
starts AS (
  SELECT listing_id, min(fd) AS start FROM (SELECT listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS fd FROM violation_state)
  WHERE fd IS NOT NULL GROUP BY listing_id),
counted AS (
  SELECT DISTINCT n.listing_id, n.level, n.sent_at
  FROM notice_log n JOIN starts s ON n.listing_id = s.listing_id, run
  WHERE n.level IN (1, 2) AND n.sent_at >= CAST(s.start AS TIMESTAMP) AND n.sent_at <= run.ts),
summary AS (
  SELECT s.listing_id,
         (SELECT min(sent_at) FROM counted c WHERE c.listing_id = s.listing_id AND c.level = 1) AS first_at,
         EXISTS (SELECT 1 FROM counted c WHERE c.listing_id = s.listing_id AND c.level = 2) AS has_second
  FROM starts s)
SELECT listing_id, CAST(level_raw AS INTEGER) AS level, first_notice_at FROM (
  SELECT listing_id,
         CASE WHEN first_at IS NULL THEN 1
              WHEN first_at <= (SELECT ts FROM run) - INTERVAL 48 HOURS AND NOT has_second THEN 2 END AS level_raw,
         CASE WHEN first_at IS NOT NULL AND first_at <= (SELECT ts FROM run) - INTERVAL 48 HOURS AND NOT has_second
              THEN first_at END AS first_notice_at
  FROM summary)
WHERE level_raw IS NOT NULL
