-- Presence status and head-count range per source record.
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       CASE WHEN effectif > 0 THEN 'Pr' ELSE 'No' END AS statut_observation,
       CASE WHEN effectif_min > 0 THEN effectif_min ELSE coalesce(effectif, effectif_max) END AS denombrement_min,
       CASE WHEN effectif_max > 0 THEN effectif_max ELSE coalesce(effectif, effectif_min) END AS denombrement_max,
       CASE WHEN effectif IS NULL AND coalesce(effectif_min, 0) = 0 AND coalesce(effectif_max, 0) = 0
            THEN NULL ELSE 'IND' END AS objet_denombrement,
       'NSP' AS type_denombrement
FROM field_observations
