-- Distinct clients of hyphenated group names with their slug and whether another client shares it.
WITH c AS (
  SELECT DISTINCT substr(group_name, 1, strpos(group_name, '-') - 1) AS client
  FROM observations WHERE strpos(group_name, '-') > 0),
s AS (SELECT client, replace(replace(regexp_replace(client, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '/', '_'), ' ', '_') AS slug FROM c)
SELECT client, slug, count(*) OVER (PARTITION BY slug) > 1 AS shared FROM s
