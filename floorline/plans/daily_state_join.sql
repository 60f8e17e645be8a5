-- Observations of the latest day joined to every state row of the same listing.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
run AS (SELECT max(d) AS run_date FROM parsed),
st AS (SELECT listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS first_day, streak_days FROM violation_state)
SELECT p.obs_id, p.listing_id, p.price, p.suggested_price, p.price_diff, p.product, p.group_name, st.first_day, st.streak_days
FROM parsed p JOIN run ON p.d = run.run_date JOIN st ON st.listing_id = p.listing_id
