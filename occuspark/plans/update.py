"""Updates of a store between full loads: single changed records, and people registered twice.

Both rewrite only the parts of the stored tables that hold rows to change, so
their cost follows the number of changes and not the size of the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.operators import ledger as ledger_ops
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.observers import link_facts_to_people, observer_links
from occuspark.operators.people import merged_people, resolve_aliases, same_people
from occuspark.operators.spatial import relate_to_zones
from occuspark.plans import load
from occuspark.plans.observations import build_facts
from occuspark.profile import ImportProfile
from occuspark.sources import schemas
from occuspark.sources import store as st
from occuspark.sources.staging import snapshot
from occuspark.sources.tables import SourceTables


def _once(store: st.Store, df: DataFrame, path: str) -> DataFrame:
    """``df`` as this run first computed it, also when the run was stopped and started again."""
    if not store.is_complete(path):
        df.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def planned_actions(changes: DataFrame, present: DataFrame, ledger: DataFrame) -> DataFrame:
    """What to do with each changed record: 'added', 'updated' or 'removed', with its known permanent id.

    ``ledger`` holds the dataset's rows.  A change to a record that neither the
    ledger nor the source has asks for nothing.
    """
    known = ledger.groupBy("identifiant_origine").agg(F.min("identifiant_permanent").alias("known_id"), F.lit(True).alias("known"))
    rows = changes.join(present.select("id_obs", F.lit(True).alias("present")), "id_obs", "left") \
        .withColumn("identifiant_origine", F.col("id_obs").cast("string")).join(known, "identifiant_origine", "left")
    known, present = F.col("known").isNotNull(), F.col("present").isNotNull() & (F.col("change_kind") != "D")
    action = F.when(known & ~present, "removed").when(known, "updated").when(present, "added")
    return rows.select("id_obs", "identifiant_origine", action.alias("action"), "known_id").filter("action IS NOT NULL")


def import_changed_records(sources: SourceTables, store: st.Store, profile: ImportProfile,
                           stop_after: str | None = None) -> DataFrame:
    """Bring the records named in the change feed up to date; returns what was done to each.

    Facts, ledger rows, observer links, spatial links and publication rows of
    these records become those of a full load, but for their keys and lineage
    dates.  Facts are computed once per run and the ledger is published first,
    so a stopped run can be started again.
    """
    d, run_id = profile.dataset_id, load.run_id_of(profile)
    load.register_dataset(store, profile)
    people = snapshot(sources, store, "people")
    load.register_people(people, snapshot(sources, store, "organisations"), store, profile)
    crosswalk = load.refresh_crosswalk(people, store)

    changes = _once(store, ledger_ops.latest_changes(sources.change_feed).select("id_obs", "change_kind"),
                    store.staging(run_id, "changes"))
    ids = bounded_broadcast(changes.select("id_obs"))
    source = _once(store, sources.observations.join(ids, "id_obs", "left_semi").select(*[f.name for f in schemas.OBSERVATIONS]),
                   store.staging(run_id, "changed_observations"))
    # part numbers are few: one for each million source ids
    parts = [r["part"] for r in changes.select(st.part_of(F.col("id_obs").cast("string")).alias("part")).distinct().collect()]
    ledger = store.parts(st.LEDGER_TABLE, d, parts)
    actions = _once(store, planned_actions(changes, source, ledger), store.staging(run_id, "actions"))
    loaded = source.join(actions.filter("action <> 'removed'").select("id_obs"), "id_obs", "left_semi")
    high = int(store.read(st.KEY_MARKS_TABLE).agg(F.max("high")).first()[0] or 0)
    facts = _once(store, build_facts(sources, profile, start=high, obs=loaded, ledger=ledger, datasets=store.datasets())
                  .withColumn("dee_date_derniere_modification", F.lit(profile.run_ts).cast("timestamp")),
                  store.staging(run_id, "facts"))
    load._checkpoint("staged_facts", stop_after)

    changed = bounded_broadcast(actions.select("identifiant_origine"))
    touched = [r["part"] for r in actions.select(st.part_of(F.col("identifiant_origine")).alias("part")).distinct().collect()]

    def merge(name: str, rows: DataFrame) -> None:
        kept = store.parts(name, d, touched).join(changed, "identifiant_origine", "left_anti")
        store.publish(kept.unionByName(rows.select(kept.columns)), name, d, parts=touched)
        load._checkpoint(name, stop_after)

    merge(st.LEDGER_TABLE, ledger_ops.ledger_from_facts(facts, d))
    merge(st.FACTS_TABLE, facts)
    top = facts.agg(F.max("cle_obs")).first()[0]
    if top is not None:
        load.mark_highest_key(store, d, top)
    merge(st.OBSERVATION_PEOPLE_TABLE, link_facts_to_people(facts, observer_links(loaded), crosswalk, d))
    records = facts.select("identifiant_origine", F.col("geom").alias("geometrie")).distinct()
    merge(st.SPATIAL_LINKS_TABLE, relate_to_zones(records, sources.zones).withColumn("jdd_id", F.lit(d)))
    merge(st.PUBLICATION_TABLE, load.publication_rows(facts, sources, profile))

    new = facts.groupBy("identifiant_origine").agg(
        F.min(F.struct("identifiant_permanent", "dee_date_derniere_modification", "dee_date_transformation")).alias("new"))
    report = actions.join(new, "identifiant_origine", "left").select(
        "identifiant_origine", "action", F.coalesce("known_id", "new.identifiant_permanent").alias("identifiant_permanent"),
        "new.dee_date_derniere_modification", "new.dee_date_transformation")
    path = store.path("outcomes", st.partition_value(run_id), "changes")
    report.write.mode("overwrite").parquet(path)
    store.remove_staging(run_id)
    return store.spark.read.parquet(path)


def merge_registry_people(sources: SourceTables, store: st.Store, profile: ImportProfile) -> DataFrame:
    """Register new people, then give everyone registered more than once a single id.

    The registry keeps all its rows, so every spelling of a merged person is still
    known and no later import registers one again.  A table of merged ids, which
    later loads read too, leads to the kept id.  Stored observer links change to it
    in the parts that name a merged person; a record links the person once.
    """
    people = snapshot(sources, store, "people")
    load.register_people(people, snapshot(sources, store, "organisations"), store, profile)
    registry = store.registry()
    aliases = store.overwrite(same_people(registry), st.ALIASES_TABLE)
    load.refresh_crosswalk(people, store)
    replaced = aliases.filter("id_personne <> id_kept")
    links = store.read(st.OBSERVATION_PEOPLE_TABLE)
    affected = links.join(bounded_broadcast(replaced), "id_personne", "left_semi") \
        .groupBy("jdd_id").agg(F.collect_set(st.part_of(F.col("identifiant_origine"))).alias("parts")).collect()
    for row in affected:  # one per dataset
        stored = store.parts(st.OBSERVATION_PEOPLE_TABLE, row["jdd_id"], row["parts"])
        merged = resolve_aliases(stored, replaced, "id_personne").distinct()
        store.publish(merged, st.OBSERVATION_PEOPLE_TABLE, row["jdd_id"], parts=row["parts"])
    return merged_people(registry, aliases)
