-- Per representative and month: first notices, and how many were resolved within two days.
WITH parsed AS (SELECT obs_id, listing_id, seller, group_name, price, suggested_price, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
dated AS (SELECT * FROM parsed WHERE d IS NOT NULL),
firsts AS (SELECT DISTINCT listing_id, sent_at FROM notice_log WHERE level = 1),
att AS (
  SELECT f.listing_id, f.sent_at,
         (SELECT p.seller FROM dated p
          WHERE p.listing_id = f.listing_id AND p.d <= CAST(f.sent_at AS DATE)
          ORDER BY p.d DESC, p.obs_id DESC LIMIT 1) AS seller
  FROM firsts f),
grp AS (
  SELECT a.*,
         (SELECT p.group_name FROM dated p
          WHERE p.seller = a.seller AND p.group_name IS NOT NULL AND p.d <= CAST(a.sent_at AS DATE)
          ORDER BY p.d DESC, p.obs_id DESC LIMIT 1) AS filled_group
  FROM att a),
chk AS (
  SELECT f.listing_id, f.sent_at, count(p.listing_id) AS checked,
         bool_or(coalesce(p.price < p.suggested_price, false)) AS any_under
  FROM firsts f LEFT JOIN dated p
    ON p.listing_id = f.listing_id AND p.d IN (CAST(f.sent_at AS DATE) + 1, CAST(f.sent_at AS DATE) + 2)
  GROUP BY f.listing_id, f.sent_at),
res AS (
  SELECT g.filled_group, g.sent_at, CASE WHEN c.checked > 0 THEN NOT c.any_under END AS resolved
  FROM grp g JOIN chk c ON c.listing_id = g.listing_id AND c.sent_at = g.sent_at)
SELECT CASE WHEN strpos(filled_group, '-') > 0 THEN substr(filled_group, strpos(filled_group, '-') + 1) END AS representative,
       strftime(sent_at, '%Y-%m') AS notice_month,
       count(*) AS notices,
       count(*) FILTER (WHERE resolved) AS resolved,
       count(*) FILTER (WHERE NOT resolved) AS unresolved,
       count(*) FILTER (WHERE resolved IS NULL) AS unchecked,
       CASE WHEN count(*) FILTER (WHERE resolved IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE resolved) AS DOUBLE) / count(*) FILTER (WHERE resolved IS NOT NULL) END AS resolved_share
FROM res
GROUP BY 1, 2
