WITH people AS (
    SELECT o.id_personne, o.email, o.id_structure, upper(trim(o.nom, ' ')) AS n, trim(o.prenom, ' ') AS p,
           trim(coalesce(upper(trim(o.nom, ' ')), '') || ' ' || coalesce(trim(o.prenom, ' '), ''), ' ') AS identite
    FROM observers o),
candidates AS (
    SELECT p.*, CASE WHEN s.nom_structure = 'PERSO' THEN 'Indépendant' ELSE s.nom_structure END AS organisme
    FROM people p JOIN structures s ON s.id_structure = p.id_structure
    WHERE NOT EXISTS (SELECT 1 FROM person_registry r WHERE r.nom = p.n AND r.prenom = p.p)
      AND NOT EXISTS (SELECT 1 FROM person_registry r WHERE r.identifiant_origine = p.id_personne
                                                         AND r.identite = p.identite)),
added AS (
    SELECT (SELECT coalesce(max(id_personne), 0) FROM person_registry)
               + row_number() OVER (ORDER BY id_personne) AS id_personne,
           identite, email AS mail, organisme, p AS prenom, n AS nom, false AS anonymiser,
           id_personne AS identifiant_origine
    FROM candidates)
-- Listed observer ids that reach no registry person, and why.
, links AS (
    SELECT id_obs, CAST(trim(tok, ' ') AS BIGINT) AS id_personne
    FROM (SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
          FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
    WHERE regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+')),
crosswalk AS (
    SELECT DISTINCT p.id_personne FROM people p
    JOIN (SELECT nom, prenom FROM person_registry UNION ALL SELECT nom, prenom FROM added) r
      ON r.nom = p.n AND r.prenom = p.p)
SELECT l.id_personne,
       CASE WHEN EXISTS (SELECT 1 FROM observers o WHERE o.id_personne = l.id_personne)
            THEN 'no_registry_match' ELSE 'unknown_person' END AS reason,
       count(DISTINCT l.id_obs) AS n_records
FROM links l WHERE l.id_personne NOT IN (SELECT id_personne FROM crosswalk)
GROUP BY l.id_personne
