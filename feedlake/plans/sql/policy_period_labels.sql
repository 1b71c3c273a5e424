-- Application period (list and detail) and business period texts.
SELECT id,
  CASE WHEN apply_type = 'ALWAYS_OPEN' THEN '상시'
       WHEN apply_type = 'CLOSED' THEN '마감'
       WHEN apply_type = 'PERIODIC' AND apply_start IS NULL AND apply_end IS NULL THEN '별도공지'
       WHEN apply_type = 'PERIODIC' THEN COALESCE(strftime(apply_start, '%Y-%m-%d'), '별도공지') || ' ~ '
                                        || COALESCE(strftime(apply_end, '%Y-%m-%d'), '별도공지')
       ELSE '미정' END AS apply_list,
  CASE WHEN apply_type = 'ALWAYS_OPEN' THEN '상시'
       WHEN apply_type = 'CLOSED' THEN '마감'
       WHEN apply_start IS NOT NULL AND apply_end IS NOT NULL
         THEN strftime(apply_start, '%Y-%m-%d') || ' ~ ' || strftime(apply_end, '%Y-%m-%d') END AS apply_detail,
  CASE WHEN period_type = 'ETC' AND period_etc IS NOT NULL THEN period_etc
       WHEN period_start IS NOT NULL AND period_end IS NOT NULL
         THEN strftime(period_start, '%Y-%m-%d') || ' ~ ' || strftime(period_end, '%Y-%m-%d')
              || CASE WHEN period_etc IS NOT NULL THEN ' (' || period_etc || ')' ELSE '' END END AS business
FROM policy_core
