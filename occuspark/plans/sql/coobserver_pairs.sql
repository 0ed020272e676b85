-- Pairs of distinct observers listed together, with the number of records.
WITH links AS (
    SELECT DISTINCT id_obs, CAST(trim(tok, ' ') AS BIGINT) AS id_personne
    FROM (SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
          FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
    WHERE regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+'))
SELECT a.id_personne AS id_a, b.id_personne AS id_b, count(*) AS n_records
FROM links a JOIN links b ON a.id_obs = b.id_obs AND a.id_personne < b.id_personne
GROUP BY 1, 2
