-- Named place as complementary data, precision class and geometry, one row per fact.
SELECT CAST(o.id_obs AS VARCHAR) AS identifiant_origine,
       CAST(json_object('lieu-dit', p.nom) AS VARCHAR) AS donnee_complementaire,
       CASE o.precision WHEN '0 à 10m' THEN 10 WHEN '10 à 100m' THEN 100 WHEN '100 à 500m' THEN 500 END
           AS precision_geometrie,
       'St' AS nature_objet_geo,
       o.geometrie AS geom
FROM field_observations o LEFT JOIN place_names p ON p.id = o.id_lieu_dit
