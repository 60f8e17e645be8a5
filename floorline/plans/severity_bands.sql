-- Each distinct streak length with its colour band and row count.
SELECT streak_days,
       CASE WHEN streak_days = 1 THEN 'green' WHEN streak_days = 2 THEN 'orange' WHEN streak_days >= 3 THEN 'red' END AS severity,
       count(*) AS row_count
FROM violation_state GROUP BY streak_days
