-- Row count per geometry type (leading upper-case ASCII letters of the WKT).
SELECT CASE WHEN geometrie IS NULL THEN NULL ELSE regexp_extract(geometrie, '^([A-Z]+)', 1) END AS type,
       count(*) AS n
FROM field_observations GROUP BY 1
