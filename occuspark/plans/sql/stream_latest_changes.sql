-- Latest change, distinct change count and first report per record of the change feed.
WITH ranked AS (
    SELECT id_obs, modified_at, change_kind,
           row_number() OVER (PARTITION BY id_obs ORDER BY modified_at DESC,
               CASE WHEN change_kind = 'D' THEN 0 WHEN change_kind = 'U' THEN 1 WHEN change_kind = 'I' THEN 2
                    WHEN change_kind IS NULL THEN 4 ELSE 3 END, change_kind) AS rk
    FROM modified_observations)
SELECT r.id_obs, r.modified_at AS last_modified_at, r.change_kind AS last_kind,
       (SELECT count(*) FROM (SELECT DISTINCT modified_at, change_kind FROM modified_observations m
                              WHERE m.id_obs = r.id_obs)) AS n_changes,
       (SELECT min(reported_at) FROM modified_observations m WHERE m.id_obs = r.id_obs) AS first_reported_at
FROM ranked r WHERE rk = 1
