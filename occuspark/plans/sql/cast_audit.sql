-- Source values the load turns to NULL or skips.
SELECT id_obs, 'cd_nom' AS column_name, cd_nom AS value FROM field_observations
WHERE cd_nom IS NOT NULL AND NOT regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+')
   OR (regexp_full_match(trim(cd_nom, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(cd_nom, ' ') AS BIGINT) IS NULL)
UNION ALL
SELECT id_obs, 'observateur', tok FROM (
    SELECT id_obs, unnest(string_split(observateur, '&')) AS tok
    FROM field_observations WHERE observateur IS NOT NULL AND observateur <> '')
WHERE NOT regexp_full_match(trim(tok, ' '), '[+-]?[0-9]+') OR TRY_CAST(trim(tok, ' ') AS BIGINT) IS NULL
UNION ALL
SELECT id_obs, 'elevation', CAST(elevation AS VARCHAR) FROM field_observations
WHERE elevation IS NOT NULL AND NOT (elevation > -10000 AND elevation < 10000)
UNION ALL
SELECT id_obs, 'decision_validation', decision_validation FROM field_observations
WHERE contains(decision_validation, '/')
  AND try_strptime(nullif(regexp_extract(decision_validation, '(?s)^(?:.* )?([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), ''),
                   '%d/%m/%Y') IS NULL
