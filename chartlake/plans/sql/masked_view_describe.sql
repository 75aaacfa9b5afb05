WITH view_columns AS (
    SELECT view_name, unnest(names) AS column_name,
        (generate_subscripts(names, 1) - 1)::INT AS column_pos
    FROM (VALUES
        ('patients', [
            'patient_id', 'patient_mrn', 'patient_ssn', 'patient_drivers_license_num',
            'patient_passport_num', 'patient_last_nm', 'patient_first_nm', 'patient_nm_prefix',
            'patient_sex', 'patient_birth_sex', 'patient_core_race', 'patient_core_ethnicity',
            'patient_marital_status', 'patient_birth_dt', 'patient_multiple_birth_ind',
            'patient_birth_city', 'patient_birth_country', 'patient_birth_state',
            'patient_death_dt', 'patient_deceased_ind', 'patient_mothers_maiden_name',
            'patient_addr_line1', 'patient_addr_line2', 'patient_addr_line3', 'patient_city',
            'patient_state', 'patient_country', 'patient_postal_cd', 'patient_latitude',
            'patient_longitude', 'patient_disability_adjusted_life_years',
            'patient_quality_adjusted_life_years', 'patient_cnt'
        ]),
        ('conditions', [
            'condition_id', 'condition_cd', 'condition_desc', 'condition_txt', 'asserted_dttm',
            'onset_dttm', 'abatement_dttm', 'verification_status', 'clinical_status',
            'condition_cnt', 'patient_id'
        ])
    ) published(view_name, names)
)
SELECT view_name, column_name, column_pos,
    CASE
        WHEN column_pos IS NULL THEN NULL
        WHEN regexp_matches(column_name, '_dt(tm)?$') THEN 'date'
        WHEN column_name LIKE '%itude' THEN 'double'
        WHEN column_name LIKE '%cnt' THEN 'int'
        ELSE 'string'
    END AS data_type,
    CASE
        WHEN column_pos IS NULL THEN 'STRAY'
        WHEN policy_name IS NULL THEN 'CLEAR'
        WHEN policy_statement_id IS NULL THEN 'UNKNOWN_POLICY'
        ELSE 'MASKED'
    END AS status,
    policy_name,
    if(policy_statement_id IS NULL, NULL, list_sort(list_distinct(coalesce(allowed_roles, []))))
        AS allowed_roles,
    replacement
FROM view_columns
FULL JOIN (FROM bindings WHERE policy_name IS NOT NULL) bound USING (view_name, column_name)
LEFT JOIN policies USING (policy_name)
