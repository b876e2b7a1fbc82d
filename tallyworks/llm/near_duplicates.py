"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas 2021).

1. Deduplicate identical sets, and prune sets with too many unique shingles to reach the threshold.
2. Partition similar sets into groups of bounded size. Each group stores the union of its tokens and
   finds the edges among its own members.
3. Build the matrix that records which groups contain each token. It bounds the overlap between a set
   and a group, and yields candidate group pairs without a cross join.
4. Verify only those candidates exactly, then compute connected components from the edges.

When computing components, edges between already connected sets are skipped. The cost of a large cluster
of near duplicates therefore scales with its size rather than its number of pairs. Shingles are compared
by their 64-bit hashes.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import (
    flatten,
    select_id_and_text,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
    unflatten,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.joins import join_by_id, salted_left_join, anti_join_by_id
from tallyworks.llm.shingles import (
    SHINGLE_WORDS,
    threshold_to_fraction,
    build_shingle_sets,
)
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.llm.token_groups import (
    GROUP_SCHEMA,
    MIXED_LABEL,
    PROBES_TYPE,
    TokenGroup,
    find_spanning_edges,
    find_edges_between,
)
from tallyworks.operators.totals import salted_join, with_group_totals
from tallyworks.sources.workspace import materialize

JACCARD_THRESHOLD = 0.75
GROUP_SETS = 512
GROUP_SHINGLES = 500_000

_SKETCH_SIZE = 9
# Only this fraction of the hash range is checked for uniqueness. The resulting lower bound suffices for most sets.
_SCREENED_SHARE = 7 / 16
_SHINGLES_PER_BUCKET = 3_000_000
_MIN_BUCKETS = 16
_SET_KEY = ["digest", "second_digest"]
_EDGE_SCHEMA = "a bigint, b bigint"

# Reference implementation in plain DuckDB SQL, which counts the shared shingles of all pairs.
DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
         FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
pairs AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM sets x JOIN sets y USING (shingle) GROUP BY ALL),
links AS (SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
          WHERE 100 * common >= 75 * (x.n + y.n - common)),
reached(doc_id, a) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a))
SELECT doc_id, n AS n_shingles, min(a) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its component.

    Two texts match if their shingle sets (see :func:`build_shingle_sets`) have a Jaccard similarity of at
    least ``threshold``. Texts that are null or have no words match nothing, and texts are never truncated.
    Rows with a duplicate ``doc_id`` are each compared by their own text. Rows with a null ``doc_id`` are
    excluded from matching and get a null component. Other columns are ignored, and empty input produces
    empty output.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = select_id_and_text(docs)
    profiles, sets = _build_profiles_and_sets(texts, width)
    groups = _materialize_groups(texts, sets, min_similarity, width, group_sets)
    intra_group_edges = groups.select(inline(arrays_zip("members", "labels"))).toDF(
        "a", "b"
    )
    cross_group_edges = _map_groups(
        _find_candidate_pairs(groups, min_similarity),
        functools.partial(find_spanning_edges, threshold=min_similarity),
        _EDGE_SCHEMA,
    )
    roots = connected_components(intra_group_edges.union(cross_group_edges))

    set_roots = sets.select("set_id", "doc_id", *_SET_KEY).join(
        roots.toDF("set_id", "root"), "set_id", "left"
    )
    set_roots = materialize(
        set_roots.withColumn("root", coalesce("root", "set_id")), "rooted"
    )
    set_components = with_group_totals(
        set_roots, ["root"], {"first_id": F.min("doc_id")}
    ).select(*_SET_KEY, "first_id")
    component_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
    doc_components = salted_left_join(
        profiles.drop("sketch"), materialize(set_components, "named"), _SET_KEY
    )
    return doc_components.select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Return every matching pair as a ``doc_id``, a greater ``other_id`` and their Jaccard ``similarity``.

    Documents with identical sets are represented by their smallest ``doc_id``, which is paired with each of
    the others at similarity 1. Edge cases are handled as in :func:`near_duplicate_components`. Prefer that
    function when components are enough, since n near duplicates produce up to n * (n - 1) / 2 pairs.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = select_id_and_text(docs)
    profiles, sets = _build_profiles_and_sets(texts, width)
    groups = _materialize_groups(
        texts, sets, min_similarity, width, group_sets
    ).withColumn("labels", col("members"))

    def find_intra_group_edges(group: TokenGroup) -> tuple[np.ndarray, ...]:
        rows, columns, similarities = group.inner_links(min_similarity)
        return group.members[rows], group.members[columns], similarities

    schema = f"{_EDGE_SCHEMA}, similarity double"
    find_cross_group_edges = functools.partial(
        find_edges_between, threshold=min_similarity
    )
    edges = _map_groups(
        groups.select(struct(*TokenGroup._fields).alias("whole")),
        find_intra_group_edges,
        schema,
    )
    edges = edges.union(
        _map_groups(
            _find_candidate_pairs(groups, min_similarity),
            find_cross_group_edges,
            schema,
        )
    )
    for endpoint in "ab":
        edges = edges.join(
            sets.selectExpr(f"set_id AS {endpoint}", f"doc_id AS {endpoint}_id"),
            endpoint,
        )
    edges = edges.selectExpr(
        "least(a_id, b_id) AS doc_id", "greatest(a_id, b_id) AS other_id", "similarity"
    )
    exact_duplicates = salted_left_join(
        profiles.selectExpr(*_SET_KEY, "doc_id AS other_id"),
        sets.select(*_SET_KEY, "doc_id"),
        _SET_KEY,
    )
    return edges.union(
        exact_duplicates.select("doc_id", "other_id", lit(1.0)).distinct()
    ).where("doc_id < other_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Drop documents whose component contains a smaller ``doc_id``, leaving all other rows unchanged."""
    duplicate_ids = (
        near_duplicate_components(docs, threshold)
        .where("component_id < doc_id")
        .select("doc_id")
    )
    return anti_join_by_id(docs, materialize(duplicate_ids, "copies"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its connected component of exact and near duplicates."""
    return near_duplicate_components(DOCUMENTS.load(spark, data_dir))


def _build_profiles_and_sets(
    texts: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    profiles = materialize(_build_profiles(texts, width), "profiles")
    return profiles, materialize(
        _deduplicate_sets(profiles, _count_unique_shingles(texts, profiles, width)),
        "sets",
    )


def _materialize_groups(
    texts: DataFrame, sets: DataFrame, threshold: Fraction, width: int, group_sets: int
) -> DataFrame:
    can_match = _meets_threshold(
        col("n_shingles") - col("n_unique"), threshold, col("n_shingles")
    )
    assignments = materialize(
        _assign_groups(sets.where(can_match), group_sets), "seats"
    )
    return materialize(
        _build_groups(join_by_id(texts, assignments), threshold, width), "groups"
    )


def _build_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Summarize each row's shingle set by its size, a 128-bit digest and a ``sketch`` of its smallest hashes."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            sketch_sizes = np.minimum(sets.sizes(), _SKETCH_SIZE)
            min_hashes = sets.hashes[
                concat_ranges(sets.offsets[:-1], sketch_sizes)
            ].view(np.int64)
            sketches = pa.ListArray.from_arrays(
                lengths_to_offsets(sketch_sizes).astype(np.int32), min_hashes
            )
            columns = [
                batch["doc_id"],
                sets.sizes(),
                sets.digests(),
                sets.digests(seed=1),
                sketches,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", *_SET_KEY, "sketch"]
            )

    schema = "doc_id bigint, n_shingles bigint, digest bigint, second_digest bigint, sketch array<bigint>"
    return texts.mapInArrow(profile_batches, schema)


def _count_unique_shingles(
    texts: DataFrame, profiles: DataFrame, width: int
) -> DataFrame:
    """For each set's ``digest``, compute ``n_unique``, a lower bound on its shingles that occur in no other row.

    Hashes are truncated to 32 bits for the shuffle, since a collision can only lower the count. Shingles
    are deduplicated within each batch, so even the most common one emits only one posting per batch.
    """
    total_shingles = profiles.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    n_buckets = max(
        math.ceil(total_shingles * _SCREENED_SHARE / _SHINGLES_PER_BUCKET), _MIN_BUCKETS
    )
    no_owner = 0

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            sampled_indices = np.flatnonzero(
                sets.hashes < np.uint64(_SCREENED_SHARE * 2**64)
            )
            hashes = sets.hashes[sampled_indices]
            owners = sets.digests()[
                offsets_to_row_indices(sets.offsets)[sampled_indices]
            ]
            distinct_indices, is_singleton = _find_distinct_and_singletons(hashes)
            owners[distinct_indices[~is_singleton]] = no_owner
            # Keep document order within each bucket so that the owner digests form runs that compress well.
            sort_keys = np.sort(
                (hashes[distinct_indices] >> np.uint64(32)).astype(np.int64) % n_buckets
                << 32
                | distinct_indices
            )
            buckets = sort_keys >> 32
            order = sort_keys & 0xFFFFFFFF
            bounds = run_bounds(buckets)
            packed = unflatten(hashes[order].astype("<u4"), bounds), unflatten(
                owners[order], bounds
            )
            yield pa.record_batch(
                [buckets[bounds[:-1]], *packed], ["bucket", "hashes", "owners"]
            )

    def count_singletons(bucket: pa.Table) -> pa.Table:
        distinct_indices, is_singleton = _find_distinct_and_singletons(
            flatten(bucket["hashes"], "<u4")[0]
        )
        owners, counts = np.unique(
            flatten(bucket["owners"], "<i8")[0][distinct_indices[is_singleton]],
            return_counts=True,
        )
        return pa.table({"digest": owners, "n": counts}).filter(owners != no_owner)

    postings = texts.mapInArrow(
        emit_postings, "bucket bigint, hashes binary, owners binary"
    )
    counts = postings.groupBy("bucket").applyInArrow(
        count_singletons, "digest bigint, n bigint"
    )
    return counts.groupBy("digest").agg(F.sum("n").alias("n_unique"))


def _find_distinct_and_singletons(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, and a mask marking the values that occur exactly once."""
    order = np.argsort(values)
    bounds = run_bounds(values[order])
    return order[bounds[:-1]], np.diff(bounds) == 1


def _deduplicate_sets(profiles: DataFrame, unique_counts: DataFrame) -> DataFrame:
    """Return each distinct set with its smallest ``doc_id`` and a ``set_id`` that is stable only once materialized."""
    valid_profiles = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = valid_profiles.groupBy(*_SET_KEY, "n_shingles", "sketch").agg(
        F.min("doc_id").alias("doc_id")
    )
    derived_columns = {
        "n_unique": zeroifnull("n_unique"),
        "set_id": monotonically_increasing_id(),
    }
    return sets.join(unique_counts, "digest", "left").withColumns(derived_columns)


def _assign_groups(sets: DataFrame, group_sets: int) -> DataFrame:
    """Assign each set to a ``group``, and replicate each group's leader into it as an ``is_guest`` row.

    A set's anchor is the first token in its sketch whose frequency is close to the sketch's median, which
    excludes both edits and boilerplate. Sets that share an anchor are split into as many groups as their
    size requires. These groups share a leader: the set with the lowest fraction of unique shingles among
    those whose sketch contains the anchor.
    """
    set_struct = struct(
        (col("n_unique") / col("n_shingles")).alias("edited"),
        "doc_id",
        "digest",
        "set_id",
    )
    entries = sets.select(
        set_struct.alias("set"),
        "n_shingles",
        posexplode("sketch").alias("place", "anchor"),
    )
    anchor_stats = materialize(
        entries.groupBy("anchor").agg(
            count("*").alias("n"), F.min("set").alias("leader")
        ),
        "anchors",
    )
    candidates = sort_array(collect_list(struct("place", "anchor", "n", "leader")))
    median_count = sort_array("options.n")[(size("options") / 2).cast("int")]
    selected_anchor = F.filter(
        "options",
        lambda candidate: candidate["n"].between(median_count / 2, median_count * 2),
    )[0]
    entries = salted_join(
        entries, anchor_stats.withColumn("n_entries", col("n")), ["anchor"], "n_entries"
    )
    set_anchors = entries.groupBy("set", "n_shingles").agg(candidates.alias("options"))
    set_anchors = materialize(
        set_anchors.withColumn("choice", selected_anchor).select(
            "set", "n_shingles", "choice.*"
        ),
        "anchored",
    )

    n_groups = ceil(
        greatest(count("*") / group_sets, F.sum("n_shingles") / GROUP_SHINGLES)
    )
    group_id = xxhash64("anchor", pmod(xxhash64("set.digest"), col("n_groups"))).alias(
        "group"
    )
    with_group_counts = with_group_totals(
        set_anchors, ["anchor"], {"n_groups": n_groups}
    )
    assignments = with_group_counts.select(
        group_id, posexplode(array("set", "leader")).alias("role", "set")
    )
    return assignments.selectExpr(
        "group", "role = 1 AS is_guest", "set.doc_id", "set.digest", "set.set_id"
    ).distinct()


def _build_groups(
    assigned_texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Build one :class:`TokenGroup` row per group. Members connected to the leader are labelled with its ``set_id``."""
    schema = to_arrow_schema(StructType.fromDDL(GROUP_SCHEMA))

    def build_group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(split_batches(batches)):
            sets = build_shingle_sets(batch["text"], width)
            set_ids = batch["set_id"].to_numpy()
            is_guest = batch["is_guest"].to_numpy(zero_copy_only=False)
            # Skip other texts that share the doc_id; they have their own group assignments.
            digest_matches = sets.digests() == batch["digest"].to_numpy()
            group_rows = []
            for start, end in itertools.pairwise(run_bounds(batch["group"].to_numpy())):
                rows = start + np.flatnonzero(digest_matches[start:end])
                group = TokenGroup.of(
                    set_ids[rows], [sets.of(row).view(np.int64) for row in rows]
                )
                group_rows.append(
                    group.labelled(threshold).only(~is_guest[rows]).as_row()
                )
            yield pa.RecordBatch.from_pylist(group_rows, schema)

    # A leader that is also a member of the group is deduplicated to one row, which sorts first.
    assignments = assigned_texts.repartition("group").groupBy(
        "group", "set_id", "digest", "text"
    )
    assignments = assignments.agg(
        F.min("is_guest").alias("is_guest"), F.max("is_guest").alias("leads")
    )
    groups = assignments.sortWithinPartitions(
        "group", desc("leads"), "set_id"
    ).mapInArrow(build_group_batches, GROUP_SCHEMA)
    return groups.withColumn("group", array_min("members"))


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``group`` so that no group is split across batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(run_bounds(batch["group"].to_numpy())[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def _find_overlapping_parts(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune each group to the ``part`` that can match other groups, and compute its ``probes`` into the matrix.

    Tokens that occur in exactly the same groups have identical matrix columns and are probed together.
    """
    matrix = groups.select("group", explode("tokens").alias("token"))
    columns = matrix.groupBy("token").agg(
        count("*").alias("n"), bit_xor(xxhash64("group")).alias("column")
    )
    shared_tokens = matrix.join(
        materialize(columns.where("n > 1"), "columns"), "token"
    ).groupBy("group")
    shared_tokens = shared_tokens.agg(
        sort_array(collect_list(struct("token", "n", "column"))).alias("shared")
    )
    candidates = groups.join(shared_tokens, "group").where(
        _meets_threshold(size("shared"), threshold, array_min("sizes"))
    )
    ddl = f"group bigint, part struct<{GROUP_SCHEMA}>, probes {PROBES_TYPE}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def prune_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pruned_groups = []
            for group_id, group_struct, *entries in zip(*batch.columns):
                group, (tokens, n_groups, columns) = TokenGroup.from_row(
                    group_struct
                ), (e.values.to_numpy() for e in entries)
                part = group.qualifying(
                    np.isin(group.tokens, tokens, assume_unique=True), threshold
                )
                if len(part.members):
                    probes = part.probes(n_groups, columns, threshold)
                    pruned_groups.append(
                        {
                            "group": group_id.as_py(),
                            "part": part.as_row(),
                            "probes": probes,
                        }
                    )
            yield pa.RecordBatch.from_pylist(pruned_groups, schema)

    group_struct = struct(*TokenGroup._fields).alias("whole")
    return candidates.select(
        "group", group_struct, "shared.token", "shared.n", "shared.column"
    ).mapInArrow(prune_groups, ddl)


def _find_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the overlapping parts of each pair of groups with matching probes.

    Probes with a matrix column's most frequent label are dropped from one side of the self-join, since
    they do not need to be compared with each other.
    """
    overlapping = materialize(_find_overlapping_parts(groups, threshold), "overlapping")
    probes = overlapping.select("group", inline("probes"))
    label_counts = (
        probes.where(col("label") != MIXED_LABEL).groupBy("column", "label").count()
    )
    top_labels = label_counts.groupBy("column").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    remaining_probes = probes.join(top_labels, ["column", "label"], "left_anti")
    join_condition = f"""a.group != b.group AND (a.label != b.label OR a.label = {MIXED_LABEL})
                   AND a.least_size <= b.reach AND b.least_size <= a.reach"""
    pairs = (
        remaining_probes.alias("a")
        .join(probes.alias("b"), "column")
        .where(join_condition)
    )
    pairs = pairs.selectExpr(
        "least(a.group, b.group) AS one", "greatest(a.group, b.group) AS other"
    ).distinct()
    for side in ("one", "other"):
        pairs = pairs.join(
            overlapping.selectExpr(f"group AS {side}", f"part AS {side}_part"), side
        )
    return pairs.select("one_part", "other_part")


def _map_groups(
    groups: DataFrame, func: Callable[..., tuple[np.ndarray, ...]], schema: str
) -> DataFrame:
    """Apply ``func`` to the one or two :class:`TokenGroup` structs in each row and return its output columns."""
    column_names = StructType.fromDDL(schema).fieldNames()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                columns = func(*map(TokenGroup.from_row, row))
                if len(columns[0]):
                    yield pa.record_batch(list(columns), column_names)

    return groups.mapInArrow(map_batches, schema)


def _meets_threshold(part: Column, share: Fraction, total: Column) -> Column:
    return part.cast("bigint") * share.denominator >= share.numerator * total
