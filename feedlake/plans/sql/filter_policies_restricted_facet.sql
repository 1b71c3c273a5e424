-- Restricted policies linked to given education, major or job-status names.
SELECT DISTINCT f.facet, l.policy_id AS id
FROM (VALUES ('education', '대학 재학'), ('education', '대학 졸업'), ('major', '공학계열'),
             ('job_status', '미취업자'), ('job_status', '프리랜서')) f(facet, name)
JOIN policy_code c ON c.facet = f.facet AND c.name = f.name
JOIN policy_link l ON l.facet = f.facet AND l.value_id = c.id
JOIN policy_eligibility e ON e.policy_id = l.policy_id
JOIN policy_core p ON p.id = l.policy_id
WHERE (f.facet = 'education' AND e.restrict_education)
   OR (f.facet = 'major' AND e.restrict_major)
   OR (f.facet = 'job_status' AND e.restrict_job_status)
