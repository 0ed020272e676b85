-- The ledger without the rows of dataset ds-main.
SELECT jdd_id, identifiant_origine, identifiant_permanent, dee_date_derniere_modification, dee_date_transformation
FROM id_ledger WHERE jdd_id IS DISTINCT FROM 'ds-main'
