-- Banks by group for the bank filter menu.
WITH g(grp, code) AS (VALUES (1, '0200000'), (2, '0303000'), (0, '0200000'), (0, '0303000'))
SELECT CAST(g.grp AS INTEGER) AS grp, b.id, b.nickname, b.image_url,
  CAST(row_number() OVER (PARTITION BY g.grp ORDER BY b.id) AS INTEGER) AS position
FROM g JOIN bank b ON b.top_fin_grp_no = g.code
