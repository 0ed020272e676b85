-- The dataset registry once ds-main is present (it is, so nothing is added).
SELECT jdd_id, jdd_code, jdd_description, jdd_metadonnee_dee_id, jdd_cadre FROM datasets
