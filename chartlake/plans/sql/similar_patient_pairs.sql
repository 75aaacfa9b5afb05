-- levenshtein() counts bytes, so both names are first respelled with one byte per code point.
WITH candidates AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, birth AS patient_birth_dt,
        regexp_extract_all(a.last_nm, '(?s).') AS letters_a,
        regexp_extract_all(b.last_nm, '(?s).') AS letters_b,
        list_distinct(letters_a || letters_b) AS alphabet
    FROM known_patients a JOIN known_patients b USING (birth, first_nm)
    WHERE a.patient_id < b.patient_id AND a.last_nm IS NOT NULL AND b.last_nm IS NOT NULL
)
SELECT patient_id_a, patient_id_b, patient_birth_dt,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS family_distance
FROM candidates
WHERE family_distance <= 2
