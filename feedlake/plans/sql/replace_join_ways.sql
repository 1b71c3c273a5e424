-- One row per sign-up channel token of every product version, duplicates kept, with its
-- 0-based position among the kept tokens.
WITH toks AS (
    SELECT id,
           list_filter(list_transform(string_split(join_way, ','),
                                      lambda t: regexp_replace(t, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
                       lambda t: t <> '') AS ways
    FROM product
    WHERE join_way IS NOT NULL
)
SELECT id AS product_id, CAST(pos AS INTEGER) AS position, way AS join_way
FROM (SELECT id, unnest(ways) AS way, unnest(range(len(ways))) AS pos FROM toks)
