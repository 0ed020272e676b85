"""Snapshots of the sources: each is read once under its declared schema and written locally.

Later steps read the snapshots, never the source again, so a source that
changes during a run cannot make two steps disagree.  People are staged with
the five columns the import reads only; secret and contact columns never
reach any written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from occuspark.sources import schemas
from occuspark.sources.store import Store
from occuspark.sources.tables import SourceTables

SNAPSHOTS = {
    "observations": ("field_observations", schemas.OBSERVATIONS),
    "people": ("observers", schemas.PEOPLE),
    "organisations": ("structures", schemas.ORGANISATIONS),
    "places": ("place_names", schemas.PLACES),
}


def snapshot(sources: SourceTables, store: Store, name: str) -> DataFrame:
    """Write (replacing) the snapshot ``name`` and return it read back."""
    table, schema = SNAPSHOTS[name]
    df = sources.table(table).select([f.name for f in schema.fields]).to(schema)
    return store.overwrite(df, f"snapshots/{name}")


def stage_all(sources: SourceTables, store: Store, run_id: str) -> list[DataFrame]:
    """Observations, people, organisations and places snapshots, in that order.

    A run that is started again goes on with the snapshots it took, unless another run has taken new ones since.
    """
    if store.is_done(run_id, "snapshots") and store.read_note("snapshots") == run_id:
        return [store.spark.read.schema(schema).parquet(store.path("snapshots", name)) for name, (_, schema) in SNAPSHOTS.items()]
    store.write_note("snapshots", run_id)
    staged = [snapshot(sources, store, name) for name in SNAPSHOTS]
    store.mark_done(run_id, "snapshots")
    return staged
