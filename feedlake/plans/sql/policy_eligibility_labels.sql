-- Display texts of each eligibility row.
WITH n AS (
  SELECT l.policy_id, l.facet, list_sort(list(c.name)) AS names
  FROM policy_link l JOIN policy_code c ON c.id = l.value_id AND c.facet = l.facet
  WHERE l.facet IN ('education', 'major', 'job_status', 'specialization')
  GROUP BY l.policy_id, l.facet)
SELECT e.policy_id,
  CASE WHEN e.age_min > 0 AND e.age_max > 0 THEN e.age_min || '세 ~ ' || e.age_max || '세'
       WHEN e.age_min > 0 THEN e.age_min || '세 이상'
       WHEN e.age_max > 0 THEN e.age_max || '세 이하'
       ELSE '제한없음' END AS age,
  CASE WHEN e.income_type = 'ANY' THEN '무관'
       WHEN e.income_type = 'RANGE' AND e.income_min IS NOT NULL AND e.income_max IS NOT NULL
         THEN e.income_min || '만원 ~ ' || e.income_max || '만원'
       WHEN e.income_type = 'TEXT' THEN e.income_text
       WHEN e.income_type = 'UNKNOWN' THEN '신청 사이트 내 확인' END AS income,
  CASE WHEN NOT e.restrict_education OR ed.names IS NULL THEN '제한없음' ELSE array_to_string(ed.names, ', ') END AS education,
  CASE WHEN NOT e.restrict_major OR mj.names IS NULL THEN '제한없음' ELSE array_to_string(mj.names, ', ') END AS major,
  CASE WHEN NOT e.restrict_job_status OR js.names IS NULL THEN '제한없음' ELSE array_to_string(js.names, ', ') END AS job_status,
  CASE WHEN NOT e.restrict_specialization OR sp.names IS NULL THEN '제한없음' ELSE array_to_string(sp.names, ', ') END AS specialization,
  COALESCE(e.eligibility_additional, '없음') AS additional,
  COALESCE(e.eligibility_restrictive, '없음') AS restrictive
FROM policy_eligibility e
LEFT JOIN n ed ON ed.policy_id = e.policy_id AND ed.facet = 'education'
LEFT JOIN n mj ON mj.policy_id = e.policy_id AND mj.facet = 'major'
LEFT JOIN n js ON js.policy_id = e.policy_id AND js.facet = 'job_status'
LEFT JOIN n sp ON sp.policy_id = e.policy_id AND sp.facet = 'specialization'
