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
-- Source person -> registry person pairs with equal normalised names, after registration.
SELECT DISTINCT p.id_personne AS id_personne_source, r.id_personne AS id_personne_registry
FROM people p JOIN (SELECT id_personne, nom, prenom FROM person_registry
                    UNION ALL SELECT id_personne, nom, prenom FROM added) r
  ON r.nom = p.n AND r.prenom = p.p
