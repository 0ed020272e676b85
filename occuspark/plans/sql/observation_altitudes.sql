-- Altitude range from the elevation; values that do not fit DECIMAL(6,2) are refused.
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       CASE WHEN elevation > -10000 AND elevation < 10000 THEN CAST(elevation AS DECIMAL(6,2)) END AS altitude_min,
       CAST(NULL AS DECIMAL(6,2)) AS altitude_moy,
       CASE WHEN elevation > -10000 AND elevation < 10000 THEN CAST(elevation AS DECIMAL(6,2)) END AS altitude_max,
       CAST(NULL AS DECIMAL(6,2)) AS profondeur_min,
       CAST(NULL AS DECIMAL(6,2)) AS profondeur_moy,
       CAST(NULL AS DECIMAL(6,2)) AS profondeur_max
FROM field_observations
