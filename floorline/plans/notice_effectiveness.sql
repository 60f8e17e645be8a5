-- Per distinct first notice: observations one or two days later, whether all were compliant, and escalation.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations WHERE listing_id IS NOT NULL),
firsts AS (SELECT DISTINCT listing_id, sent_at FROM notice_log WHERE level = 1)
SELECT f.listing_id, f.sent_at,
       (SELECT count(*) FROM parsed o WHERE o.listing_id = f.listing_id
          AND o.d BETWEEN CAST(f.sent_at AS DATE) + 1 AND CAST(f.sent_at AS DATE) + 2) AS checked,
       CASE WHEN (SELECT count(*) FROM parsed o WHERE o.listing_id = f.listing_id
                    AND o.d BETWEEN CAST(f.sent_at AS DATE) + 1 AND CAST(f.sent_at AS DATE) + 2) = 0 THEN NULL
            ELSE NOT EXISTS (SELECT 1 FROM parsed o WHERE o.listing_id = f.listing_id
                    AND o.d BETWEEN CAST(f.sent_at AS DATE) + 1 AND CAST(f.sent_at AS DATE) + 2
                    AND o.price < o.suggested_price) END AS resolved,
       EXISTS (SELECT 1 FROM notice_log n WHERE n.listing_id = f.listing_id AND n.level = 2 AND n.sent_at > f.sent_at) AS escalated
FROM firsts f
