-- Comment, dataset attributes and fixed provenance codes of the records of 'ds-main'.
SELECT CAST(o.id_obs AS VARCHAR) AS identifiant_origine, o.remarque_obs AS commentaire,
       'obsocc' AS code_idcnp_dispositif, 'NON' AS dee_floutage, '0' AS diffusion_niveau_precision,
       'Re' AS ds_publique, d.jdd_code, d.jdd_id, d.jdd_metadonnee_dee_id, CAST(NULL AS VARCHAR) AS jdd_source_id,
       'PNG' AS organisme_gestionnaire_donnees, 'PNG' AS org_transformation, 'Te' AS statut_source,
       CAST(NULL AS VARCHAR) AS reference_biblio
FROM field_observations o JOIN datasets d ON d.jdd_id = 'ds-main'
