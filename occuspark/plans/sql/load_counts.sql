-- Row counts of a load of ds-main into an empty fact table.
WITH facts AS (
    SELECT count(*) AS n FROM field_observations o JOIN datasets d ON d.jdd_id = 'ds-main'
    LEFT JOIN place_names p ON p.id = o.id_lieu_dit)
SELECT 'before_delete' AS metric, (SELECT count(*) FROM id_ledger WHERE jdd_id = 'ds-main') AS n
UNION ALL SELECT 'after_delete', 0
UNION ALL SELECT 'dataset_after_load', n FROM facts
UNION ALL SELECT 'table_after_load', n FROM facts
