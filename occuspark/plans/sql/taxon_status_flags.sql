-- Threat and protection codes per accepted taxon.
SELECT cd_ref,
       coalesce(list_sort(list_distinct(list(code_statut) FILTER (WHERE cd_type_statut = 'LRR'))), []) AS threat_codes,
       coalesce(list_sort(list_distinct(list(code_statut) FILTER (WHERE cd_type_statut IN ('PN', 'PR')))), [])
           AS protection_codes,
       bool_or(code_statut IN ('CR', 'EN', 'RE', 'EW', 'NE', 'DD', 'EPN', 'EPC', 'EPI')) AS listed,
       count(*) AS n_rows
FROM taxon_status GROUP BY cd_ref
