-- Validation level from the status text; validation date from the last dd/mm/yyyy
-- that starts the decision text or follows a space.
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       CASE WHEN statut_validation IS NULL THEN '6'
            WHEN statut_validation = 'à valider' THEN '3'
            WHEN statut_validation = 'non valide' THEN '4'
            ELSE '1' END AS validite_niveau,
       CAST(try_strptime(nullif(regexp_extract(decision_validation, '(?s)^(?:.* )?([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), ''),
                         '%d/%m/%Y') AS DATE) AS validite_date_validation
FROM field_observations
