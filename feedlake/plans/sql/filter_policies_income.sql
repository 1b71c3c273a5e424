-- Policies whose income condition contains 1000-3000.
SELECT p.id FROM policy_core p JOIN policy_eligibility e ON e.policy_id = p.id
WHERE e.income_type IN ('ANY', 'TEXT', 'UNKNOWN')
   OR (e.income_type = 'RANGE' AND (e.income_min IS NULL OR e.income_min <= 1000)
       AND (e.income_max IS NULL OR e.income_max >= 3000))
