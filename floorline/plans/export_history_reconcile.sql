-- Per own-brand capture day: listings in the export, in the history, in both and in one only.
WITH e AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d, listing_id FROM brand_export WHERE brand = 'VOXTRA' AND listing_id IS NOT NULL),
ex AS (SELECT * FROM e WHERE d IS NOT NULL),
h AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d, listing_id FROM observations WHERE listing_id IS NOT NULL),
hx AS (SELECT * FROM h WHERE d IN (SELECT d FROM ex))
SELECT c.d AS obs_date,
       (SELECT count(*) FROM ex WHERE ex.d = c.d) AS export_listings,
       (SELECT count(*) FROM hx WHERE hx.d = c.d) AS history_listings,
       (SELECT count(*) FROM ex JOIN hx USING (d, listing_id) WHERE ex.d = c.d) AS "both",
       (SELECT count(*) FROM ex WHERE ex.d = c.d AND NOT EXISTS (SELECT 1 FROM hx WHERE hx.d = ex.d AND hx.listing_id = ex.listing_id)) AS only_export,
       (SELECT count(*) FROM hx WHERE hx.d = c.d AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.d = hx.d AND ex.listing_id = hx.listing_id)) AS only_history
FROM (SELECT DISTINCT d FROM ex) c
