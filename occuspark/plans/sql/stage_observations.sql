-- Snapshot of the field-entry export, 38 declared columns, unchanged.
SELECT id_obs, date_obs, date_debut_obs, date_fin_obs, date_textuelle, regne, nom_vern, nom_complet, cd_nom,
       effectif_textuel, effectif_min, effectif_max, type_effectif, phenologie, id_waypoint, longitude, latitude,
       localisation, observateur, numerisateur, validateur, structure, remarque_obs, code_insee, id_lieu_dit,
       diffusable, precision, statut_validation, id_etude, id_protocole, effectif, url_photo, commentaire_photo,
       decision_validation, heure_obs, determination, elevation, geometrie
FROM field_observations
