-- Lineage of each name's accepted taxon, walking parent links until a root, a dangling parent or a repeat.
WITH RECURSIVE walk(start, node, depth, path) AS (
    SELECT cd_nom, cd_nom, 0, [cd_nom] FROM taxa WHERE cd_nom = cd_ref
    UNION ALL
    SELECT w.start, p.cd_nom, w.depth + 1, list_append(w.path, p.cd_nom)
    FROM walk w JOIN taxa t ON t.cd_nom = w.node JOIN taxa p ON p.cd_nom = t.cd_sup
    WHERE NOT list_contains(w.path, p.cd_nom)),
chain AS (
    SELECT w.start, w.depth, t.rang, w.node FROM walk w JOIN taxa t ON t.cd_nom = w.node),
per_ref AS (
    SELECT start AS ref, CAST(max(depth) AS INTEGER) AS depth,
           arg_min(node, depth) FILTER (WHERE rang = 'KD') AS kingdom,
           arg_min(node, depth) FILTER (WHERE rang = 'PH') AS phylum,
           arg_min(node, depth) FILTER (WHERE rang = 'CL') AS class_code,
           arg_min(node, depth) FILTER (WHERE rang = 'OR') AS order_code,
           arg_min(node, depth) FILTER (WHERE rang = 'FM') AS family,
           arg_min(node, depth) FILTER (WHERE rang = 'GN') AS genus
    FROM chain GROUP BY start)
SELECT t.cd_nom, t.cd_ref, r.depth, r.kingdom, r.phylum, r.class_code, r.order_code, r.family, r.genus
FROM taxa t LEFT JOIN per_ref r ON r.ref = t.cd_ref
