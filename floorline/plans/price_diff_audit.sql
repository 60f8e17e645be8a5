-- Rows with both prices known whose stored difference is missing or not price minus floor.
SELECT obs_id, listing_id, price, suggested_price, price_diff, price - suggested_price AS expected_diff
FROM observations
WHERE price IS NOT NULL AND suggested_price IS NOT NULL
  AND (price_diff IS NULL OR price_diff <> price - suggested_price)
