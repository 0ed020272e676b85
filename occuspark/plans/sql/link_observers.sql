-- Observation-person links of ds-main's facts through the name crosswalk (after registration).
WITH people AS (
    SELECT o.id_personne, o.email, o.id_structure, upper(trim(o.nom, ' ')) AS n, trim(o.prenom, ' ') AS p,
           trim(coalesce(upper(trim(o.nom, ' ')), '') || ' ' || coalesce(trim(o.prenom, ' '), ''), ' ') AS identite
    FROM observers o),
candidates AS (
    SELECT p.* FROM people p JOIN structures s ON s.id_structure = p.id_structure
    WHERE NOT EXISTS (SELECT 1 FROM person_registry r WHERE r.nom = p.n AND r.prenom = p.p)
      AND NOT EXISTS (SELECT 1 FROM person_registry r WHERE r.identifiant_origine = p.id_personne
                                                         AND r.identite = p.identite)),
added AS (
    SELECT (SELECT coalesce(max(id_personne), 0) FROM person_registry)
               + row_number() OVER (ORDER BY id_personne) AS id_personne, p AS prenom, n AS nom
    FROM candidates),
crosswalk AS (
    SELECT DISTINCT p.id_personne AS src, r.id_personne AS reg
    FROM people p JOIN (SELECT id_personne, nom, prenom FROM person_registry
                        UNION ALL SELECT id_personne, nom, prenom FROM added) r
      ON r.nom = p.n AND r.prenom = p.p),
links AS (
    SELECT id_obs, CAST(trim(tok, ' ') AS BIGINT) AS id_personne
    FROM (SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
          FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
    WHERE regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+')),
facts AS (
    SELECT o.id_obs, row_number() OVER (ORDER BY o.id_obs, p.nom) AS cle_obs
    FROM field_observations o JOIN datasets d ON d.jdd_id = 'ds-main'
    LEFT JOIN place_names p ON p.id = o.id_lieu_dit)
SELECT 'ds-main' AS jdd_id, CAST(f.id_obs AS VARCHAR) AS identifiant_origine, f.cle_obs,
       c.reg AS id_personne, 'Obs' AS role_personne
FROM facts f JOIN links l ON l.id_obs = f.id_obs JOIN crosswalk c ON c.src = l.id_personne
