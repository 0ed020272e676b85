-- Monthly records and taxa per kingdom name taken from the taxonomy lineage.
WITH RECURSIVE coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cd_nom, ' ') AS BIGINT) END AS code
    FROM field_observations),
recs AS (
    SELECT CASE WHEN c.code < 0 THEN c.code ELSE t.cd_ref END AS ref,
           coalesce(c.date_obs, c.date_debut_obs) AS day_start
    FROM coded c LEFT JOIN taxa t ON t.cd_nom = c.code),
walk(start, node, depth, path) AS (
    SELECT cd_nom, cd_nom, 0, [cd_nom] FROM taxa WHERE cd_nom = cd_ref
    UNION ALL
    SELECT w.start, p.cd_nom, w.depth + 1, list_append(w.path, p.cd_nom)
    FROM walk w JOIN taxa t ON t.cd_nom = w.node JOIN taxa p ON p.cd_nom = t.cd_sup
    WHERE NOT list_contains(w.path, p.cd_nom)),
kingdoms AS (
    SELECT w.start AS ref, arg_min(t.lb_nom, w.depth) AS kingdom
    FROM walk w JOIN taxa t ON t.cd_nom = w.node WHERE t.rang = 'KD' GROUP BY w.start)
SELECT k.kingdom, CAST(date_trunc('month', r.day_start) AS DATE) AS month, count(*) AS n_records,
       count(DISTINCT r.ref) AS n_taxa
FROM recs r LEFT JOIN kingdoms k ON k.ref = r.ref
WHERE r.day_start IS NOT NULL
GROUP BY 1, 2
