-- Under-floor flag of every observation: 1 strictly under a known floor, else 0.
SELECT obs_id, CAST(CASE WHEN price < suggested_price THEN 1 ELSE 0 END AS INTEGER) AS irregular
FROM observations
