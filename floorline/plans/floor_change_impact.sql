-- Changes of a product's floor and how soon its listings under the new one followed.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(obs_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obs_date), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(trim(obs_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS d FROM observations),
o AS (SELECT * FROM parsed WHERE d IS NOT NULL AND listing_id IS NOT NULL AND price IS NOT NULL AND suggested_price IS NOT NULL),
floors AS (SELECT product_code, d, min(suggested_price) AS floor, count(DISTINCT listing_id) AS listings FROM o GROUP BY ALL HAVING count(DISTINCT suggested_price) = 1),
changes AS (SELECT *, lag(floor) OVER (PARTITION BY product_code ORDER BY d) AS old FROM floors QUALIFY old <> floor),
lows AS (SELECT product_code, listing_id, d, min(price) AS low FROM o GROUP BY ALL),
under AS (
  SELECT c.product_code, c.d, (SELECT min(m.d) FROM lows m WHERE m.product_code = c.product_code AND m.listing_id = l.listing_id AND m.d > c.d AND m.low >= c.floor) AS ok
  FROM changes c JOIN lows l ON l.product_code = c.product_code AND l.d = c.d AND l.low < c.floor)
SELECT c.product_code, c.d AS change_date, c.old AS old_floor, c.floor AS new_floor, c.listings, count(u.d) AS under_listings, count(u.ok) AS followed, avg(u.ok - u.d) AS mean_days
FROM changes c LEFT JOIN under u ON u.product_code = c.product_code AND u.d = c.d GROUP BY ALL
