-- The five values recomputed under corrected rules.
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       CASE WHEN effectif > 0 OR effectif_min > 0 OR effectif_max > 0 THEN 'Pr' ELSE 'No' END AS statut_observation,
       CASE lower(phenologie) WHEN 'femelle' THEN 2 WHEN 'mâle' THEN 3 WHEN 'indeterminé' THEN 1
                              WHEN 'indéterminé' THEN 1 ELSE 0 END AS occ_sexe,
       CASE WHEN diffusable THEN 'NON' ELSE 'OUI' END AS sensible,
       CASE WHEN diffusable THEN '0' ELSE '4' END AS sensi_niveau,
       localisation AS obs_contexte,
       remarque_obs AS obs_description
FROM field_observations
