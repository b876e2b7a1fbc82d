"""Merge-on-read census store, updated from revision feeds.

Each feed appends only the latest revision per cell, and readers apply those on top of the base table.
Only :func:`compact_store` rewrites the base table. The latest revision of each cell is retained
indefinitely, including deletes, so merges are idempotent and order-independent: an older revision
never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.revisions import (
    PRECEDENCE_COLUMNS,
    revised_census,
    select_latest_revisions,
)
from tallyworks.plans.census.terms import CELL_KEYS
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import CENSUS, CENSUS_REVISIONS, Table
from tallyworks.sources.workspace import new_scratch_path

# Pending revisions are applied at read time; compacted revisions are already reflected in the base table.
PENDING_REVISIONS = Table("pending_revisions", CENSUS_REVISIONS.schema)
COMPACTED_REVISIONS = Table("folded_revisions", CENSUS_REVISIONS.schema)


def create_store(census: DataFrame, store_path: str) -> None:
    """Start a store from a trimmed census. A store that already exists is left as it is."""
    snapshot = Snapshot(census.sparkSession, store_path)
    if snapshot.version == 0:
        snapshot.replace(CENSUS, census)
        snapshot.publish()


def apply_revisions(revisions: DataFrame, store_path: str) -> DataFrame:
    """Atomically merge revisions into the store and return the updated census."""
    snapshot = Snapshot(revisions.sparkSession, store_path)
    stage_revisions(snapshot, revisions)
    snapshot.publish()
    return read_current_census(snapshot)


def compact_store(spark: SparkSession, store_path: str) -> None:
    """Compact pending revisions into the base table, making reads cheaper without changing their results."""
    snapshot = Snapshot(spark, store_path)
    if snapshot.partitions(PENDING_REVISIONS):
        snapshot.replace(CENSUS, read_current_census(snapshot))
        snapshot.replace(
            COMPACTED_REVISIONS, select_latest_revisions(_read_all_revisions(snapshot))
        )
        snapshot.drop(PENDING_REVISIONS)
        snapshot.publish()


def read_current_census(
    snapshot: Snapshot, cells: DataFrame | None = None
) -> DataFrame:
    """Read the census with all merged revisions applied, optionally filtered to the given ``cells``."""
    base_df, pending_df = snapshot.read(CENSUS), snapshot.read(PENDING_REVISIONS)
    if cells is not None:
        base_df, pending_df = (
            df.join(cells, list(CELL_KEYS), "left_semi") for df in (base_df, pending_df)
        )
    return revised_census(
        base_df, select_latest_revisions(pending_df), revised_cells=pending_df
    )


def stage_revisions(snapshot: Snapshot, revisions: DataFrame) -> DataFrame:
    """Merge revisions into the snapshot without publishing it, and return those that took effect."""
    if not snapshot.partitions(CENSUS):
        raise ValueError("The store holds no census yet")
    existing_df = _read_all_revisions(snapshot).select(
        struct(*CELL_KEYS).alias("cell"),
        struct(*PRECEDENCE_COLUMNS).alias("precedence"),
    )
    is_stale = [
        *(col(name) == col("cell")[name] for name in CELL_KEYS),
        struct(*PRECEDENCE_COLUMNS) <= col("precedence"),
    ]
    staged_df = snapshot.append(
        PENDING_REVISIONS,
        select_latest_revisions(revisions).join(existing_df, is_stale, "left_anti"),
    )
    snapshot.merge_appends(PENDING_REVISIONS, select_latest_revisions)
    return staged_df


def _read_all_revisions(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(COMPACTED_REVISIONS).union(snapshot.read(PENDING_REVISIONS))


def census_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all revisions to a new census store and return the updated census."""
    store_path = new_scratch_path(spark, "census-store")
    create_store(load_census(spark, data_dir), store_path)
    return apply_revisions(CENSUS_REVISIONS.load(spark, data_dir), store_path)
