-- Publication rows of ds-main's facts: geometry only at (reassessed) sensitivity level 0.
WITH coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations),
facts AS (
    SELECT c.id_obs, c.geometrie, c.diffusable, CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS ref
    FROM coded c JOIN datasets d ON d.jdd_id = 'ds-main'
    LEFT JOIN taxa t ON t.cd_nom = c.code
    LEFT JOIN place_names p ON p.id = c.id_lieu_dit),
levels AS (
    SELECT f.*, CASE WHEN f.ref IN (SELECT cd_ref FROM taxon_status
                                    WHERE code_statut IN ('CR', 'EN', 'RE', 'EW', 'NE', 'DD', 'EPN', 'EPC', 'EPI'))
                     THEN '4' WHEN f.diffusable THEN '0' ELSE '4' END AS level
    FROM facts f)
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine, 'ds-main' AS jdd_id, level AS sensi_niveau,
       CASE WHEN level = '0' THEN geometrie END AS geom
FROM levels
