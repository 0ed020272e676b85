-- Snapshot of the source people: the five columns the import reads, unchanged.
SELECT id_personne, prenom, nom, email, id_structure FROM observers
