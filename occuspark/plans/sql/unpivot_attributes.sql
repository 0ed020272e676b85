-- How-seen text of every fact of ds-main as an extra attribute; keys follow the source id.
WITH facts AS (
    SELECT o.id_obs, o.determination, row_number() OVER (ORDER BY o.id_obs, p.nom) AS cle_obs
    FROM field_observations o JOIN datasets d ON d.jdd_id = 'ds-main'
    LEFT JOIN place_names p ON p.id = o.id_lieu_dit)
SELECT DISTINCT cle_obs, CAST(id_obs AS VARCHAR) AS identifiant_origine, 'détermination' AS parametre,
       determination AS valeur
FROM facts WHERE determination IS NOT NULL
