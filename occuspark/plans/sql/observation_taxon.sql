-- Accepted taxon code and cited name per source record.
WITH coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations)
SELECT CAST(c.id_obs AS VARCHAR) AS identifiant_origine,
       CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS cd_nom,
       CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS cd_ref,
       '11.0' AS version_taxref,
       coalesce(c.nom_complet, c.nom_vern) AS nom_cite
FROM coded c LEFT JOIN taxa t ON t.cd_nom = c.code
