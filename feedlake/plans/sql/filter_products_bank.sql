-- Product versions of the banks named in each comma list: '1,2' and the nicknames of
-- banks 1 and 21.  All-digit tokens name a bank id, others a nickname; a product matches
-- on its bank's company name.
WITH lists AS (
    SELECT '1,2' AS list
    UNION ALL
    SELECT string_agg(nickname, ',' ORDER BY id) FROM bank WHERE id IN (1, 21)
), toks AS (
    SELECT list, trim(tok) AS tok FROM (SELECT list, unnest(string_split(list, ',')) AS tok FROM lists)
), picked AS (
    SELECT DISTINCT toks.list, b.kor_co_nm
    FROM toks JOIN bank b
      ON (regexp_full_match(toks.tok, '[0-9]+') AND b.id = TRY_CAST(toks.tok AS BIGINT))
      OR (NOT regexp_full_match(toks.tok, '[0-9]+') AND b.nickname = toks.tok)
    WHERE toks.tok <> ''
)
SELECT DISTINCT picked.list, p.id
FROM picked JOIN product p ON p.kor_co_nm = picked.kor_co_nm
