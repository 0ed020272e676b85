"""Column expressions: parsing, standardisation rules, identifiers and geometry."""
