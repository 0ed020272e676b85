-- The 13-key subject descriptor as JSON text.
SELECT CAST(id_obs AS VARCHAR) AS identifiant_origine,
       CAST(json_object(
           'obs_methode', CASE determination WHEN 'Vu' THEN '0' WHEN 'Entendu' THEN '1'
                              WHEN 'Indice de présence' THEN '20' WHEN 'Cadavre' THEN '20'
                              WHEN 'Capture' THEN '20' ELSE '21' END,
           'occ_etat_biologique', CASE determination WHEN 'Vu' THEN '2' WHEN 'Entendu' THEN '2'
                                      WHEN 'Capture' THEN '2' WHEN 'Cadavre' THEN '3'
                                      WHEN 'Indéterminé' THEN '0' WHEN 'Indice de présence' THEN '0'
                                      ELSE '1' END,
           'occ_naturalite', '0',
           'occ_sexe', 0,
           'occ_stade_de_vie', CASE type_effectif WHEN 'Adulte' THEN 2 WHEN 'Juvénile' THEN 3
                                   WHEN 'Oeuf/ponte' THEN 9 ELSE 0 END,
           'occ_statut_biogeographique', '1',
           'occ_statut_biologique', '1',
           'preuve_existante', '0',
           'preuve_numerique', NULL,
           'preuve_non_numerique', NULL,
           'obs_contexte', 'localisation',
           'obs_description', 'remarques_obs',
           'occ_methode_determination', NULL) AS VARCHAR) AS descriptif_sujet
FROM field_observations
