-- Records per accepted taxon including its descendants, with the number of recorded taxa below.
WITH RECURSIVE coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations),
own AS (
    SELECT CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS ref, count(*) AS n
    FROM coded c LEFT JOIN taxa t ON t.cd_nom = c.code GROUP BY 1),
walk(start, node, path) AS (
    SELECT cd_nom, cd_nom, [cd_nom] FROM taxa WHERE cd_nom = cd_ref
    UNION ALL
    SELECT w.start, p.cd_nom, list_append(w.path, p.cd_nom)
    FROM walk w JOIN taxa t ON t.cd_nom = w.node JOIN taxa p ON p.cd_nom = t.cd_sup
    WHERE NOT list_contains(w.path, p.cd_nom)),
spread AS (
    SELECT w.node AS ancestor, o.ref, o.n FROM own o JOIN walk w ON w.start = o.ref
    WHERE o.ref IN (SELECT cd_nom FROM taxa))
SELECT s.ancestor AS cd_ref, a.rang, coalesce(max(o.n), 0) AS n_own, sum(s.n) AS n_total,
       count(DISTINCT s.ref) AS n_taxa_below
FROM spread s JOIN taxa a ON a.cd_nom = s.ancestor AND a.cd_nom = a.cd_ref
LEFT JOIN own o ON o.ref = s.ancestor
GROUP BY s.ancestor, a.rang
