-- Audit timestamps as Seoul local minute text.
SELECT id,
  strftime(timezone('Asia/Seoul', created_at), '%Y-%m-%d %H:%M') AS created_at,
  strftime(timezone('Asia/Seoul', updated_at), '%Y-%m-%d %H:%M') AS updated_at,
  strftime(timezone('Asia/Seoul', first_external_created), '%Y-%m-%d %H:%M') AS first_external_created,
  strftime(timezone('Asia/Seoul', last_external_modified), '%Y-%m-%d %H:%M') AS last_external_modified
FROM policy_core
