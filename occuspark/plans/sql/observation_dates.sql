-- Start and end day and time of day with the site's UTC offset (-04:00).
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       coalesce(date_obs, date_debut_obs) AS date_debut,
       coalesce(date_obs, date_fin_obs) AS date_fin,
       heure_obs || '-04:00' AS heure_debut,
       heure_obs || '-04:00' AS heure_fin,
       CAST(NULL AS DATE) AS date_determination
FROM field_observations
