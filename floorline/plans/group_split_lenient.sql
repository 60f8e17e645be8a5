-- Lenient split of each distinct group name.
SELECT group_name,
       CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) ELSE group_name END AS client,
       CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
FROM (SELECT DISTINCT group_name FROM observations)
