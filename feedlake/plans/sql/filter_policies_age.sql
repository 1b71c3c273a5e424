-- Policies whose age range admits ages 15, 25 and 40.
SELECT CAST(a.age AS INTEGER) AS age, p.id
FROM (VALUES (15), (25), (40)) a(age)
JOIN policy_core p ON TRUE
JOIN policy_eligibility e ON e.policy_id = p.id
WHERE (e.age_min IS NULL OR e.age_min <= a.age) AND (e.age_max IS NULL OR e.age_max >= a.age)
