-- Per section of the daily summary, report lines in each severity band.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
st AS (SELECT listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS first_day, streak_days FROM violation_state),
j AS (
  SELECT p.listing_id, st.streak_days,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) END AS client,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
  FROM parsed p JOIN run ON p.d = run.run_date JOIN st ON st.listing_id = p.listing_id
  WHERE NOT coalesce(starts_with(product, '(RESTRITOS)'), false) AND NOT coalesce(starts_with(product, '(NÃO MONITORADO)'), false)),
g AS (
  SELECT representative, client,
         count(*) FILTER (WHERE streak_days = 1) AS green_rows,
         count(*) FILTER (WHERE streak_days = 2) AS orange_rows,
         count(*) FILTER (WHERE streak_days >= 3) AS red_rows,
         count(*) FILTER (WHERE streak_days IS NULL OR streak_days < 1) AS unbanded_rows,
         count(*) AS row_count
  FROM j WHERE client IS NOT NULL AND representative IS NOT NULL GROUP BY representative, client)
SELECT representative, client,
       CAST(row_number() OVER (ORDER BY representative COLLATE "binary", client COLLATE "binary") AS INTEGER) AS section_no,
       green_rows, orange_rows, red_rows, unbanded_rows, row_count
FROM g
