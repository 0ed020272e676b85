"""DataFrame-to-DataFrame operators: lookups, keys, people, ledger, spatial, sketches."""
