-- Snapshot of the named places, unchanged.
SELECT id, nom, geometrie FROM place_names
