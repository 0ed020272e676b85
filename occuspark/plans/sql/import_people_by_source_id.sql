-- Corrected reconciliation: by stored source id, then by name, then registration.
WITH people AS (
    SELECT o.id_personne, o.id_structure, upper(trim(o.nom, ' ')) AS n, trim(o.prenom, ' ') AS p
    FROM observers o),
matched AS (
    SELECT p.id_personne,
           (SELECT min(r.id_personne) FROM person_registry r WHERE r.identifiant_origine = p.id_personne) AS by_origin,
           (SELECT min(r.id_personne) FROM person_registry r WHERE r.nom = p.n AND r.prenom = p.p) AS by_name,
           EXISTS (SELECT 1 FROM structures s WHERE s.id_structure = p.id_structure) AS has_org
    FROM people p),
kinds AS (
    SELECT *, CASE WHEN by_origin IS NOT NULL THEN 'source_id' WHEN by_name IS NOT NULL THEN 'name'
                   WHEN has_org THEN 'new' ELSE 'skipped' END AS match_kind
    FROM matched)
SELECT id_personne AS id_personne_source, match_kind,
       CASE match_kind WHEN 'source_id' THEN by_origin WHEN 'name' THEN by_name
            WHEN 'new' THEN (SELECT coalesce(max(id_personne), 0) FROM person_registry)
                            + row_number() OVER (PARTITION BY match_kind = 'new' ORDER BY id_personne)
       END AS id_personne_registry
FROM kinds
