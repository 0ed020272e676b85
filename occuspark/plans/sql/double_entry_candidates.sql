-- Records equal in every field but id_obs and numerisateur; one row per non-first member.
WITH g AS (
    SELECT id_obs,
           min(id_obs) OVER w AS first_id_obs,
           count(*) OVER w AS group_size
    FROM field_observations
    WINDOW w AS (PARTITION BY date_obs, date_debut_obs, date_fin_obs, date_textuelle, regne, nom_vern,
                 nom_complet, cd_nom, effectif_textuel, effectif_min, effectif_max, type_effectif, phenologie,
                 id_waypoint, longitude, latitude, localisation, observateur, validateur, structure,
                 remarque_obs, code_insee, id_lieu_dit, diffusable, precision, statut_validation, id_etude,
                 id_protocole, effectif, url_photo, commentaire_photo, decision_validation, heure_obs,
                 determination, elevation, geometrie))
SELECT id_obs, first_id_obs, group_size FROM g WHERE group_size >= 2 AND id_obs <> first_id_obs
