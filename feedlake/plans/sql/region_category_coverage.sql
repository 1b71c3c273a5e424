WITH RECURSIVE districts(above, id) AS (
  SELECT id, id FROM district UNION SELECT d.above, n.id FROM districts d JOIN district n ON n.parent_id = d.id),
categories(above, id) AS (
  SELECT id, id FROM category UNION SELECT c.above, n.id FROM categories c JOIN category n ON n.parent_id = c.id),
open_policies AS (
  SELECT DISTINCT id AS policy_id FROM policy_core
  WHERE apply_type = 'ALWAYS_OPEN' OR (apply_type = 'PERIODIC' AND DATE '2024-03-15' BETWEEN apply_start AND apply_end)),
links AS (SELECT DISTINCT policy_id, facet, value_id AS id FROM policy_link SEMI JOIN open_policies USING (policy_id)),
inside AS (
  SELECT policy_id, above AS district_id, count(*) AS inside FROM links JOIN districts USING (id) WHERE facet = 'region' GROUP BY ALL),
regions AS (SELECT policy_id, count(*) AS regions FROM links WHERE facet = 'region' GROUP BY ALL),
kinds AS (
  SELECT DISTINCT policy_id, above AS category_id FROM links JOIN categories USING (id) WHERE facet = 'category'
  UNION ALL SELECT policy_id, NULL FROM open_policies),
counted AS (SELECT * FROM inside JOIN regions USING (policy_id) JOIN kinds USING (policy_id)),
cells AS (SELECT d.id AS district_id, c.id AS category_id FROM district d, (SELECT id FROM category UNION ALL SELECT NULL) c)
SELECT g.district_id, g.category_id, count(n.policy_id) AS policies, count(n.policy_id) FILTER (n.inside = n.regions) AS local_policies
FROM cells g LEFT JOIN counted n ON n.district_id = g.district_id AND n.category_id IS NOT DISTINCT FROM g.category_id
GROUP BY g.district_id, g.category_id
