-- Every policy numbered under the deadline, newest and oldest listing orders, pages of ten.
WITH k AS (
  SELECT id, CASE WHEN status = 'CLOSED' THEN 1 ELSE 0 END AS closed_last,
    CASE WHEN apply_type = 'CLOSED' THEN DATE '9999-12-31'
         WHEN apply_type = 'PERIODIC' AND apply_end IS NOT NULL THEN apply_end
         ELSE DATE '9999-12-30' END AS deadline,
    first_external_created AS fc
  FROM policy_core),
r AS (
  SELECT 'deadline' AS sort_by, id, row_number() OVER (ORDER BY closed_last, deadline, id) AS position FROM k
  UNION ALL
  SELECT 'newest', id, row_number() OVER (ORDER BY closed_last, fc DESC NULLS LAST, id) FROM k
  UNION ALL
  SELECT 'oldest', id, row_number() OVER (ORDER BY closed_last, fc ASC NULLS LAST, id) FROM k)
SELECT sort_by, id, CAST(position AS BIGINT) AS position, CAST((position - 1) // 10 + 1 AS BIGINT) AS page FROM r
