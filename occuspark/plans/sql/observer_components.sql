-- Connected components of the co-listing graph, labelled by their smallest id.
WITH RECURSIVE links AS (
    SELECT DISTINCT id_obs, CAST(trim(tok, ' ') AS BIGINT) AS id_personne
    FROM (SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
          FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
    WHERE regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+')),
edges AS (
    SELECT DISTINCT a.id_personne AS src, b.id_personne AS dst
    FROM links a JOIN links b ON a.id_obs = b.id_obs),
reach(node, label) AS (
    SELECT DISTINCT id_personne, id_personne FROM links
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.label),
labelled AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS id_personne, component, count(*) OVER (PARTITION BY component) AS component_size
FROM labelled
