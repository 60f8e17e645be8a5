-- Client texts that fold alike under case, white-space and accent folding.
WITH c AS (
  SELECT CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) ELSE group_name END AS client
  FROM observations WHERE group_name IS NOT NULL),
f AS (SELECT client, strip_accents(lower(trim(regexp_replace(client, '\s+', ' ', 'g')))) AS folded FROM c)
SELECT folded, list_sort(list(DISTINCT client)) AS variants, count(*) AS row_count
FROM f GROUP BY folded HAVING count(DISTINCT client) >= 2
