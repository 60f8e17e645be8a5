-- Observations whose listing id is not excluded; NULL ids are kept.
SELECT o.* FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM excluded_listings e WHERE e.listing_id = o.listing_id)
