"""Incremental population totals over a stream of revisions that may be duplicated or out of order.

Each batch writes its effective revisions and one row per area. Totals are adjusted by the old and new values of
the changed cells. Row counts and non-null counts determine when an area is dropped or a total becomes null.
"""

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.jobs.census_revisions import read_current_census, stage_revisions
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.revisions import UPSERT
from tallyworks.plans.census.terms import AREA_KEYS, COUNT_COLUMNS
from tallyworks.plans.census.totals import TOTAL_COLUMNS
from tallyworks.sources.replay import replay_as_stream
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import CENSUS, CENSUS_REVISIONS, Table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming.backfill import BACKFILL_BATCHES
from tallyworks.streaming.sinks import update_snapshot_per_batch

_AGGREGATE_COLUMNS = (
    "n_rows",
    *(f"{kind}_{count}" for count in COUNT_COLUMNS for kind in ("sum", "n")),
)
AREA_AGGREGATES = Table(
    "area_tallies",
    ", ".join(
        [
            *(f"{k} string" for k in AREA_KEYS),
            *(f"{c} bigint" for c in _AGGREGATE_COLUMNS),
        ]
    ),
)


def initialise_totals(census: DataFrame, output_dir: str) -> None:
    """Store a trimmed census and its totals as the initial snapshot, unless one already exists."""
    snapshot = Snapshot(census.sparkSession, output_dir)
    if snapshot.version == 0:
        snapshot.replace(CENSUS, census)
        _store_aggregates(snapshot, _area_deltas(snapshot.read(CENSUS), +1))
        snapshot.publish()


def track_revisions(
    revisions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the census stored by :func:`initialise_totals` and update the totals incrementally."""

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        previous_snapshot = copy.copy(snapshot)
        effective = stage_revisions(snapshot, batch)
        old_rows = read_current_census(previous_snapshot, effective)
        new_rows = effective.filter(col("change_type") == UPSERT)
        _store_aggregates(
            snapshot,
            snapshot.read(AREA_AGGREGATES)
            .union(_area_deltas(old_rows, -1))
            .union(_area_deltas(new_rows, +1)),
        )

    return update_snapshot_per_batch(revisions, output_dir, merge_batch, every=every)


def read_current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the four population totals per district and neighbourhood as of the latest batch."""
    totals = (
        when(col(f"n_{count}") > 0, col(f"sum_{count}")).alias(TOTAL_COLUMNS[count])
        for count in COUNT_COLUMNS
    )
    return Snapshot(spark, output_dir).read(AREA_AGGREGATES).select(*AREA_KEYS, *totals)


def _area_deltas(census: DataFrame, sign: int) -> DataFrame:
    """Return each row's contribution to its area's aggregates, negated when ``sign`` is -1."""
    exprs = [
        "1",
        *(
            expr
            for count in COUNT_COLUMNS
            for expr in (f"zeroifnull({count})", f"int({count} IS NOT NULL)")
        ),
    ]
    return census.selectExpr(
        *AREA_KEYS,
        *(
            f"{sign}L * {expr} AS {name}"
            for expr, name in zip(exprs, _AGGREGATE_COLUMNS)
        ),
    )


def _store_aggregates(snapshot: Snapshot, partial_aggregates: DataFrame) -> None:
    snapshot.replace(
        AREA_AGGREGATES,
        partial_aggregates.groupBy(*AREA_KEYS)
        .agg(*sum_aggregates(*_AGGREGATE_COLUMNS))
        .filter("n_rows > 0"),
    )


def stream_census_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all revisions as an out-of-order stream and return the final population totals."""
    revisions = CENSUS_REVISIONS.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "census-totals")
    initialise_totals(load_census(spark, data_dir), output_dir)
    replay_as_stream(
        revisions, pmod("revision_id", BACKFILL_BATCHES), track_revisions, output_dir
    )
    return read_current_totals(spark, output_dir)
