-- Policies open to each marital choice.
SELECT v.value, p.id
FROM (VALUES ('제한없음'), ('기혼'), ('미혼')) v(value)
JOIN policy_core p ON TRUE
JOIN policy_eligibility e ON e.policy_id = p.id
WHERE (v.value = '제한없음' AND (e.marital_status IN ('ANY', 'UNKNOWN') OR e.marital_status IS NULL))
   OR (v.value = '기혼' AND e.marital_status = 'MARRIED')
   OR (v.value = '미혼' AND e.marital_status = 'SINGLE')
