-- Sellers linked through shared clients: component labelled by its smallest seller.
WITH RECURSIVE edges AS (
  SELECT DISTINCT seller,
         CASE WHEN strpos(group_name, '-') > 0 THEN substr(group_name, 1, strpos(group_name, '-') - 1) ELSE group_name END AS client
  FROM observations WHERE seller IS NOT NULL AND group_name IS NOT NULL),
pairs AS (SELECT DISTINCT a.seller AS s1, b.seller AS s2 FROM edges a JOIN edges b ON a.client = b.client),
reach(s1, s2) AS (
  SELECT s1, s2 FROM pairs
  UNION
  SELECT r.s1, p.s2 FROM reach r JOIN pairs p ON r.s2 = p.s1),
comp AS (SELECT s1 AS seller, min(s2) AS component FROM reach GROUP BY s1),
sizes AS (
  SELECT c.component, count(DISTINCT e.seller) AS sellers, count(DISTINCT e.client) AS clients
  FROM comp c JOIN edges e ON e.seller = c.seller GROUP BY c.component)
SELECT c.seller, c.component, s.sellers, s.clients FROM comp c JOIN sizes s USING (component)
