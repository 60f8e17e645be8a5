-- Outbox: one notice per recipient and report of its client, recipients without a report skipped.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM restricted_observations),
run AS (SELECT max(d) AS run_date FROM parsed),
st AS (SELECT listing_id FROM restricted_state),
j AS (
  SELECT CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) END AS client,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
  FROM parsed p JOIN run ON p.d = run.run_date JOIN st ON st.listing_id = p.listing_id),
reports AS (
  SELECT DISTINCT client, representative,
         replace(replace(regexp_replace(client, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '/', '_'), ' ', '_') AS slug,
         replace(replace(regexp_replace(client, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '/', '_'), ' ', '_') || '-' || md5(client || chr(31) || representative) AS report_key
  FROM j WHERE client IS NOT NULL AND representative IS NOT NULL),
cc AS (SELECT *, list_filter(coalesce(cc, []), lambda x: x IS NOT NULL AND x <> '') AS ccs FROM recipients WHERE recipient <> '')
SELECT c.recipient, m.report_key, m.client, array_to_string(c.ccs, ', ') AS cc, list_concat([c.recipient], c.ccs) AS delivery,
       'Restricted listings report - ' || strftime((SELECT run_date FROM run), '%d/%m/%Y') AS subject,
       CASE WHEN m.report_key IS NOT NULL THEN
         '<p>Dear ' || replace(replace(replace(replace(replace(m.client, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
         || ',</p><p>Attached is the report of listings that offer products barred from online sale. Please have them removed.</p>' END AS body,
       CASE WHEN m.report_key IS NULL THEN 'no_report'
            WHEN regexp_replace(m.client, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'no_client' ELSE 'ready' END AS status
FROM cc c LEFT JOIN reports m ON m.slug = c.client_slug
