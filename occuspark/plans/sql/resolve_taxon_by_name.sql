-- Accepted taxa proposed from typed scientific names of unresolved records.
WITH coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations),
unresolved AS (
    SELECT c.id_obs, lower(regexp_replace(regexp_replace(c.nom_complet, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k
    FROM coded c LEFT JOIN taxa t ON t.cd_nom = c.code
    WHERE (CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END) IS NULL AND c.nom_complet IS NOT NULL),
names AS (
    SELECT lower(regexp_replace(regexp_replace(lb_nom, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, cd_ref FROM taxa
    UNION ALL
    SELECT lower(regexp_replace(regexp_replace(nom_complet, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), cd_ref FROM taxa)
SELECT u.id_obs, count(DISTINCT n.cd_ref) AS n_candidates,
       CASE WHEN count(DISTINCT n.cd_ref) = 1 THEN min(n.cd_ref) END AS cd_ref
FROM unresolved u JOIN names n ON n.k = u.k GROUP BY u.id_obs
