-- Distinct sign-up channels of each product version: comma-split, stripped, blanks
-- dropped, sorted by code point; a NULL channel list gives an empty array.
SELECT id AS product_id,
       coalesce(list_sort(list_distinct(list_filter(
           list_transform(string_split(join_way, ','), lambda t: regexp_replace(t, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
           lambda t: t <> ''))), []::VARCHAR[]) AS channels
FROM product
