-- Daily summary: unrestricted, assigned rows of the day with section number and severity.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
st AS (SELECT listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS first_day, streak_days FROM violation_state),
j AS (
  SELECT p.*, st.first_day, st.streak_days,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) END AS client,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, strpos(group_name, '-') + 1) END AS representative
  FROM parsed p JOIN run ON p.d = run.run_date JOIN st ON st.listing_id = p.listing_id
  WHERE NOT coalesce(starts_with(product, '(RESTRITOS)'), false) AND NOT coalesce(starts_with(product, '(NÃO MONITORADO)'), false)),
rows AS (SELECT * FROM j WHERE client IS NOT NULL AND representative IS NOT NULL),
sections AS (
  SELECT representative, client, CAST(row_number() OVER (ORDER BY representative COLLATE "binary", client COLLATE "binary") AS INTEGER) AS section_no
  FROM (SELECT DISTINCT representative, client FROM rows))
SELECT s.section_no, r.representative, r.client, r.product_code, r.product, r.link, r.seller, r.price, r.suggested_price,
       r.price_diff, r.first_day, r.streak_days,
       CASE WHEN r.streak_days = 1 THEN 'green' WHEN r.streak_days = 2 THEN 'orange' WHEN r.streak_days >= 3 THEN 'red' END AS severity,
       r.listing_id
FROM rows r JOIN sections s USING (representative, client)
