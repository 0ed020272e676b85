-- The ledger after merging each record's latest change into ds-main's rows.
WITH ranked AS (
    SELECT id_obs, modified_at, change_kind,
           row_number() OVER (PARTITION BY id_obs ORDER BY modified_at DESC,
                              CASE change_kind WHEN 'D' THEN 0 WHEN 'U' THEN 1 ELSE 2 END) AS rk
    FROM modified_observations WHERE change_kind IN ('D', 'U', 'I')),
latest AS (SELECT CAST(id_obs AS VARCHAR) AS origin, modified_at, change_kind FROM ranked WHERE rk = 1)
SELECT jdd_id, identifiant_origine, identifiant_permanent, dee_date_derniere_modification, dee_date_transformation
FROM id_ledger WHERE jdd_id IS DISTINCT FROM 'ds-main'
UNION ALL
SELECT l.jdd_id, l.identifiant_origine, l.identifiant_permanent,
       CASE WHEN c.change_kind IN ('U', 'I') THEN c.modified_at ELSE l.dee_date_derniere_modification END,
       l.dee_date_transformation
FROM id_ledger l LEFT JOIN latest c ON c.origin = l.identifiant_origine
WHERE l.jdd_id = 'ds-main' AND c.change_kind IS DISTINCT FROM 'D'
