-- Source people sharing a normalised surname and given name.
WITH people AS (
    SELECT id_personne, upper(trim(nom, ' ')) AS n, trim(prenom, ' ') AS p FROM observers),
groups AS (
    SELECT n, p, count(*) AS n_people, list_sort(list(id_personne)) AS ids FROM people
    WHERE n IS NOT NULL AND p IS NOT NULL GROUP BY n, p HAVING count(*) >= 2)
SELECT g.n AS nom, g.p AS prenom, g.n_people, g.ids,
       (SELECT count(*) FROM person_registry r WHERE r.nom = g.n AND r.prenom = g.p) AS n_registry
FROM groups g
