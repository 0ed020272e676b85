WITH coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations),
recs AS (
    SELECT c.*, CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS ref,
           coalesce(c.date_obs, c.date_debut_obs) AS day_start,
           coalesce(c.date_obs, c.date_fin_obs) AS day_end,
           CASE WHEN c.elevation > -10000 AND c.elevation < 10000 THEN CAST(c.elevation AS DECIMAL(6,2)) END AS alt,
           CASE WHEN c.effectif_min > 0 THEN c.effectif_min ELSE coalesce(c.effectif, c.effectif_max) END AS n_min,
           CASE WHEN c.effectif_max > 0 THEN c.effectif_max ELSE coalesce(c.effectif, c.effectif_min) END AS n_max,
           CASE WHEN c.statut_validation IS NULL THEN '6' WHEN c.statut_validation = 'à valider' THEN '3'
                WHEN c.statut_validation = 'non valide' THEN '4' ELSE '1' END AS level,
           CAST(try_strptime(nullif(regexp_extract(c.decision_validation,
                '(?s)^(?:.* )?([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), ''), '%d/%m/%Y') AS DATE) AS validated_on
    FROM coded c LEFT JOIN taxa t ON t.cd_nom = c.code),
links AS (
    SELECT id_obs, CAST(trim(tok, ' ') AS BIGINT) AS id_personne
    FROM (SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
          FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
    WHERE regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+'))
-- Records, taxa, observers and first/last day per commune code (NULL is a group).
SELECT r.code_insee, count(*) AS n_records, count(DISTINCT r.ref) AS n_taxa,
       (SELECT count(DISTINCT l.id_personne) FROM links l JOIN recs r2 ON r2.id_obs = l.id_obs
         WHERE r2.code_insee IS NOT DISTINCT FROM r.code_insee) AS n_observers,
       min(r.day_start) AS first_day, max(r.day_start) AS last_day
FROM recs r GROUP BY r.code_insee
