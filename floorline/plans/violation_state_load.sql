-- Both state tables with scope and parsed first day beside the raw text.
SELECT 'price' AS scope, listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS first_day, first_day AS first_day_raw, streak_days FROM violation_state
UNION ALL
SELECT 'restricted' AS scope, listing_id, CASE WHEN regexp_full_match(trim(first_day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(first_day), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(first_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(first_day), '%Y-%m-%d') AS DATE) END AS first_day, first_day AS first_day_raw, streak_days FROM restricted_state
