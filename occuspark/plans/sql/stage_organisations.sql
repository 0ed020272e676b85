-- Snapshot of the organisations as declared.
SELECT id_structure, nom_structure, detail_nom_structure, statut, adresse_1, code_postal, ville, pays, tel, fax,
       courriel_1, courriel_2, site_web, remarque, createur, diffusable, date_maj
FROM structures
