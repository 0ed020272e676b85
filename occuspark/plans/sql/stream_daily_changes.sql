-- Daily distinct changes, records and changes reported over a day late.
WITH changes AS (
    SELECT id_obs, modified_at, change_kind, min(reported_at) AS first_reported
    FROM modified_observations GROUP BY id_obs, modified_at, change_kind)
SELECT CAST(modified_at AS DATE) AS day, count(*) AS n_changes, count(DISTINCT id_obs) AS n_ids,
       count(*) FILTER (WHERE first_reported > modified_at + INTERVAL 24 HOURS) AS n_late
FROM changes GROUP BY 1
