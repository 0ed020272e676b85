-- Registry people whose source person's normalised name has changed.
SELECT r.id_personne, r.identifiant_origine, r.nom AS registry_nom, r.prenom AS registry_prenom,
       upper(trim(o.nom, ' ')) AS source_nom, trim(o.prenom, ' ') AS source_prenom
FROM person_registry r JOIN observers o ON o.id_personne = r.identifiant_origine
WHERE r.nom IS DISTINCT FROM upper(trim(o.nom, ' ')) OR r.prenom IS DISTINCT FROM trim(o.prenom, ' ')
