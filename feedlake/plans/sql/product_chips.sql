-- Display chips of each product version in the list and detail views: no-visit when no
-- channel token mentions a branch, then anyone-can-join by keywords in the member text.
WITH p AS (
    SELECT id,
           coalesce(list_filter(list_transform(string_split(join_way, ','),
                                               lambda t: regexp_replace(t, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
                                lambda t: t <> ''), []::VARCHAR[]) AS ways,
           replace(coalesce(join_member, ''), ' ', '') AS member
    FROM product
), views AS (
    SELECT 'list' AS view UNION ALL SELECT 'detail'
), texts AS (
    SELECT views.view, p.id, p.ways,
           CASE WHEN views.view = 'list' THEN replace(replace(p.member, chr(13), ''), chr(10), '') ELSE p.member END AS m
    FROM p, views
)
SELECT view, id,
       list_filter([
           CASE WHEN len(list_filter(ways, lambda w: contains(w, '영업점'))) = 0 THEN '방문없이 가입' END,
           CASE WHEN contains(m, '개인') OR contains(m, '없음') OR contains(m, '모든고객') OR contains(m, '누구나가입가능')
                     OR (view = 'list' AND contains(m, '내·외국인대상')) THEN '누구나 가입' END],
           lambda c: c IS NOT NULL) AS chips
FROM texts
