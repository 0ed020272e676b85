"""Spark-native import and standardisation of wildlife observation records.

The package stages field-entry exports, reconciles observers against a person
registry, resolves taxon codes, maps every record to a standard 50-column
occurrence fact, reloads a dataset repeatably while keeping each record's
permanent identifier, and derives spatial links, sensitivity levels,
publication tables and audit reports.  Every step is a DataFrame plan.
"""

from occuspark.profile import ImportProfile

__all__ = ["ImportProfile"]
