SELECT policy_name, policy_statement_id,
    list_sort(list_distinct(coalesce(allowed_roles, []))) AS allowed_roles,
    replacement,
    (SELECT count(*) FROM bindings WHERE bindings.policy_name = policies.policy_name)
        AS bound_columns
FROM policies
