WITH policy_docs AS (
  SELECT ingested_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM policy_pages WHERE http_status = 200),
policy_lists AS (
  SELECT ingested_at, CASE WHEN json_type(doc, '$.result') = 'OBJECT' THEN doc->'$.result' ELSE doc END AS doc FROM policy_docs),
policy_items AS (
  SELECT ingested_at, unnest(CASE WHEN json_array_length(doc, '$.youthPolicyList') > 0 THEN json_extract(doc, '$.youthPolicyList[*]')
                                  ELSE json_extract(doc, '$.items[*]') END) AS item FROM policy_lists),
policy_seen AS (
  SELECT item->>'$.plcyNo' AS id, max(ingested_at) AS last_seen_at FROM policy_items WHERE item->>'$.plcyNo' IS NOT NULL GROUP BY ALL),
product_items AS (
  SELECT product_type, ingested_at, unnest(json_extract(CASE WHEN json_valid(payload) THEN payload::JSON END, '$.result.baseList[*]')) AS item
  FROM product_pages),
product_seen AS (
  SELECT product_type, 'finlife_' || lower(product_type) AS ext_source, item->>'$.fin_prdt_cd' AS ext_id, max(ingested_at) AS last_seen_at
  FROM product_items WHERE item->>'$.fin_prdt_cd' <> '' GROUP BY ALL)
SELECT 'policy' AS kind, c.id AS record, s.last_seen_at
FROM policy_core c LEFT JOIN policy_seen s USING (id), (SELECT max(last_seen_at)::DATE AS day FROM policy_seen) l
WHERE l.day IS NOT NULL AND (s.last_seen_at IS NULL OR s.last_seen_at::DATE < l.day - 14)
UNION ALL
SELECT 'product', p.id::VARCHAR, s.last_seen_at
FROM product p LEFT JOIN product_seen s USING (product_type, ext_source, ext_id), (SELECT max(last_seen_at)::DATE AS day FROM product_seen) l
WHERE p.is_current AND l.day IS NOT NULL AND (s.last_seen_at IS NULL OR s.last_seen_at::DATE < l.day - 14)
