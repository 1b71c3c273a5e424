-- Ten open policies for a 25-year-old in districts 11001/11002 as of 2024-03-15, closing soonest.
WITH s AS (
  SELECT p.id, p.title, p.apply_type, p.apply_end,
    CASE WHEN p.apply_type = 'ALWAYS_OPEN' THEN 'OPEN'
         WHEN p.apply_type = 'CLOSED' THEN 'CLOSED'
         WHEN p.apply_type = 'PERIODIC' AND p.apply_start IS NOT NULL AND p.apply_end IS NOT NULL THEN
           CASE WHEN DATE '2024-03-15' BETWEEN p.apply_start AND p.apply_end THEN 'OPEN'
                WHEN DATE '2024-03-15' < p.apply_start THEN 'UPCOMING' ELSE 'CLOSED' END
         ELSE 'UNKNOWN' END AS status
  FROM policy_core p),
hits AS (
  SELECT s.* FROM s
  WHERE s.status = 'OPEN'
    AND EXISTS (SELECT 1 FROM policy_eligibility e WHERE e.policy_id = s.id
                AND (e.age_min IS NULL OR e.age_min <= 25) AND (e.age_max IS NULL OR e.age_max >= 25))
    AND EXISTS (SELECT 1 FROM policy_link l WHERE l.policy_id = s.id AND l.facet = 'region'
                AND l.value_id IN (11001, 11002))),
ranked AS (
  SELECT hits.*, row_number() OVER (ORDER BY
      CASE WHEN apply_type = 'CLOSED' THEN DATE '9999-12-31'
           WHEN apply_type = 'PERIODIC' AND apply_end IS NOT NULL THEN apply_end
           ELSE DATE '9999-12-30' END, id) AS rnk
  FROM hits)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.id, r.title, r.apply_end,
  CAST(date_diff('day', DATE '2024-03-15', r.apply_end) AS INTEGER) AS days_left,
  COALESCE((SELECT string_agg(DISTINCT c.name, ', ' ORDER BY c.name)
            FROM policy_link l JOIN policy_code c ON c.id = l.value_id AND c.facet = 'keyword'
            WHERE l.policy_id = r.id AND l.facet = 'keyword'), '') AS keywords
FROM ranked r WHERE r.rnk <= 10
