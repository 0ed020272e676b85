-- Cited place ids matching no place, with the single place id equal after trimming and upper-casing.
WITH unmatched AS (
    SELECT id_lieu_dit, count(*) AS n_records FROM field_observations o
    WHERE id_lieu_dit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM place_names p WHERE p.id = o.id_lieu_dit)
    GROUP BY id_lieu_dit),
keys AS (
    SELECT upper(regexp_replace(id, '^\s+|\s+$', '', 'g')) AS k, count(DISTINCT id) AS n, min(id) AS id
    FROM place_names GROUP BY 1)
SELECT u.id_lieu_dit, u.n_records, CASE WHEN k.n = 1 THEN k.id END AS near_match
FROM unmatched u LEFT JOIN keys k ON k.k = upper(regexp_replace(u.id_lieu_dit, '^\s+|\s+$', '', 'g'))
