"""Batched beam search over a neighbour graph for the maximum inner products.

Each query keeps a beam of the best nodes seen so far. A hop expands its frontier (the nodes newly added
to the beam), scores their neighbours against the query, and keeps the best. A query has converged when
a hop leaves its beam unchanged.

The graph is never broadcast. It is partitioned into regions of bounded size, each holding its vectors and
their incoming links. A query is sent to each region once per hop along with its frontier, so links are
traversed where their targets are scored and no per-link shuffle is needed.

At a fixed beam width, recall drops as the index grows. A sample of the queries is therefore also
searched by brute force, and the beam is widened until recall on that sample reaches the target.
"""

import math
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm import vector_blocks as blocks
from tallyworks.llm.arrays import (
    flatten,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
    sorted_distinct,
)
from tallyworks.llm.joins import salted_left_join
from tallyworks.llm.neighbour_graph import NeighbourGraph, build_neighbour_graph
from tallyworks.llm.vector_blocks import (
    NO_NODE,
    SLOT_BITS,
    Receive,
    pack_messages,
    records,
    decode_node_ids,
)
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.totals import salted_join
from tallyworks.sources.workspace import materialize

NEIGHBOURS = 20
BEAM = 64
MAX_BEAM = 4096
QUERY_STRIDE = 20
RECALL_SAMPLE_SIZE = 400
# Leaves a margin above 0.9 so that sampling error does not mask a true recall below 0.9.
MIN_RECALL = 0.92

_ENTRY_NODES = 4
_QUERIES_PER_MATMUL = 256
_PAIRS_PER_PRODUCT = 1024
_VISITS_PER_BATCH = 32_768
# A query receives far more candidates per step than a graph node does, so query blocks hold fewer rows.
_QUERY_WEIGHT = 8
_RESULTS_SCHEMA = "query bigint, node bigint, score double"
_CANDIDATE_DTYPE = np.dtype([("slot", "<u2"), ("node", "<i8"), ("score", "<f8")])


class SearchResult(NamedTuple):
    """The ``neighbours`` found, the ``beam`` width used and the ``recall`` on a sample of the queries."""

    neighbours: DataFrame
    beam: int
    recall: float


def search_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = NEIGHBOURS, beam: int = BEAM
) -> DataFrame:
    """Return the approximate top ``k`` neighbours by inner product for each ``vec_id`` and ``embedding`` row.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision. A query need not be indexed, and never matches its own id. Ties
    go to the smaller ``vec_id``, and an index with too few rows returns all of them. Invalid queries are
    dropped as during indexing, and duplicates are removed. A wider ``beam`` increases recall and cost.
    """
    return _search(graph, _partition_graph(graph), queries, k, beam)


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    min_recall: float = MIN_RECALL,
    beam: int = BEAM,
    max_beam: int = MAX_BEAM,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> SearchResult:
    """Search as in :func:`search_neighbours`, doubling ``beam`` until recall reaches ``min_recall``.

    Recall is measured against brute force on ``sample_size`` queries, where a row that ties with a true
    neighbour counts as a hit. It is 1 if there are no true neighbours. If the next beam would exceed
    ``max_beam``, the last result is returned with a warning.
    """
    exact_by_query = _find_exact_neighbours(graph, queries, k, sample_size).groupBy(
        "query_id"
    )
    ground_truth = materialize(
        exact_by_query.agg(F.min("score").alias("floor"), count("*").alias("n")),
        "wanted",
    )
    beam = max(beam, k + 1)
    regions = _partition_graph(graph)
    while True:
        neighbours = materialize(
            _search(graph, regions, queries, k, beam), "neighbours"
        )
        recall = _compute_recall(neighbours, ground_truth)
        if recall >= min_recall or 2 * beam > max_beam:
            break
        beam *= 2
    if recall < min_recall:
        warnings.warn(
            f"Recall is only {recall:.3f} with a beam of {beam}; raise the graph's degree",
            stacklevel=2,
        )
    return SearchResult(neighbours, beam, recall)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_to_recall(build_neighbour_graph(embeddings), queries).neighbours


def _partition_graph(graph: NeighbourGraph) -> DataFrame:
    """Partition the graph into regions by link target, splitting regions that are skewed by hub nodes."""
    dimensions = graph.dimensions
    degree = graph.degree
    region_width = blocks.blocks_per_region(graph.n_blocks)
    node_dtype = np.dtype([("node", "<i8"), ("vector", "<f8", (dimensions,))])
    # Each link is encoded as one integer: source * span + the target's offset within its region.
    span = region_width << SLOT_BITS

    def send_vectors(block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        vectors = receive("vectors", "<f8").reshape(-1, dimensions)
        nodes = (block << SLOT_BITS) + np.arange(len(vectors))
        yield pack_messages(
            "residents", block // region_width, records(node_dtype, nodes, vectors)
        )

    def send_links(block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        links = receive("links", "<i8").reshape(-1, 2 * degree)
        sources = (block << SLOT_BITS) + np.nonzero(links != NO_NODE)[0]
        targets = links[links != NO_NODE]
        yield pack_messages("links", targets // span, sources * span + targets % span)

    def build_region(region: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        sources, targets = np.divmod(np.sort(receive("links", "<i8")), span)
        if not len(sources):
            return
        node_records = receive("residents", node_dtype)
        bounds = run_bounds(sources)
        sort_order = np.argsort(node_records["node"])
        nodes = node_records["node"][sort_order]
        sources = sources[bounds[:-1]]
        targets = np.searchsorted(nodes % span, targets).astype("<i4")
        yield pack_messages("nodes", region, nodes)
        yield pack_messages("vectors", region, node_records["vector"][sort_order])
        yield pack_messages("sources", region, sources)
        yield pack_messages("bounds", region, bounds.astype("<i4"))
        yield pack_messages("targets", region, targets)

    links = materialize(blocks.map_messages(send_links, graph.links), "links")
    vectors = blocks.map_messages(send_vectors, graph.vectors)
    return materialize(
        blocks.cogroup_with_skew_split(
            build_region, math.ceil(graph.n_blocks / region_width), links, vectors
        ),
        "regions",
    )


def _search(
    graph: NeighbourGraph, regions: DataFrame, queries: DataFrame, k: int, beam: int
) -> DataFrame:
    valid_queries = (
        blocks.filter_valid_vectors(queries)
        .withColumn("vector", blocks.resize_vector(graph.dimensions))
        .distinct()
    )
    valid_queries = materialize(valid_queries, "queries")
    vector_counts = valid_queries.groupBy("vector").count()
    weighted_count = vector_counts.count() * _QUERY_WEIGHT * math.ceil(beam / BEAM)
    # Use a multiple of the graph's block count, so a query's block determines the graph block it would be indexed in.
    n_replicas = math.ceil(
        blocks.required_block_count(weighted_count, graph.dimensions) / graph.n_blocks
    )
    n_blocks = n_replicas * graph.n_blocks
    query_nodes = materialize(
        blocks.assign_node_ids(vector_counts, n_blocks), "queries"
    )
    query_vectors = materialize(
        blocks.pack_vector_messages(query_nodes, "questions"), "queries"
    )

    search = _BeamSearch(graph.n_blocks, graph.dimensions, max(beam, k + 1))
    cogroup = blocks.cogroup_by_block
    region_ids = [
        row.block
        for row in blocks.filter_by_kind(regions, "nodes").select("block").collect()
    ]
    replica_blocks = explode(sequence("block", lit(n_blocks - 1), lit(graph.n_blocks)))
    state = materialize(
        cogroup(
            search.enter,
            n_blocks,
            query_vectors,
            graph.vectors.withColumn("block", replica_blocks),
        ),
        "beams",
    )
    while blocks.count_records(state, "travellers"):
        candidates = blocks.cross_join_blocks(
            search.follow,
            region_ids,
            blocks.filter_by_kind(state, "travellers"),
            regions,
        )
        state = materialize(
            cogroup(
                search.accept,
                n_blocks,
                candidates,
                blocks.filter_by_kind(state, "beams"),
                query_vectors,
            ),
            "beams",
        )

    scored_nodes = blocks.filter_by_kind(state, "beams").mapInArrow(
        search.unpack, _RESULTS_SCHEMA
    )
    query_mapping = salted_join(
        valid_queries, query_nodes, ["vector"], "count"
    ).selectExpr("vec_id", "node AS query")
    return _rank_results(
        materialize(query_mapping, "askers"), scored_nodes, graph.members, k
    )


def _find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Find the exact neighbours of a sample of the queries by scoring it against every block of the graph."""
    valid_queries = (
        blocks.filter_valid_vectors(queries)
        .withColumn("vector", blocks.resize_vector(graph.dimensions))
        .distinct()
    )
    sample = valid_queries.orderBy(xxhash64("vec_id", "vector")).limit(sample_size)
    sample = materialize(
        sample.withColumn("query", monotonically_increasing_id()), "sample"
    )
    sample_table = sample.toArrow()
    query_keys = sample_table["query"].to_numpy()
    query_vectors = (
        sample_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, graph.dimensions)
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["records"]):
                vectors = np.frombuffer(payload.as_buffer(), "<f8").reshape(
                    -1, query_vectors.shape[1]
                )
                n_best = min(k + 1, len(vectors))
                slots = np.argpartition(query_vectors @ vectors.T, -n_best)[
                    :, -n_best:
                ].ravel()
                query_indices = np.arange(len(slots)) // n_best
                # Use the same scoring routine as the search, so a pair gets a bit-identical score in both.
                scores = _inner_products(query_vectors, query_indices, vectors, slots)
                columns = [
                    query_keys[query_indices],
                    (block << SLOT_BITS) + slots,
                    scores,
                ]
                yield pa.record_batch(columns, ["query", "node", "score"])

    return _rank_results(
        sample, graph.vectors.mapInArrow(scan_blocks, _RESULTS_SCHEMA), graph.members, k
    )


def _compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting up to ``n`` rows that score at least ``floor`` as hits for each sampled query."""
    hits = (
        neighbours.join(broadcast(ground_truth), "query_id")
        .filter("score >= floor")
        .groupBy("query_id")
        .count()
    )
    recall = F.sum(least(zeroifnull("count"), "n")) / F.sum("n")
    return (
        ground_truth.join(hits, "query_id", "left")
        .agg(coalesce(recall, lit(1.0)))
        .first()[0]
    )


def _rank_results(
    query_mapping: DataFrame, scored_nodes: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Expand the nodes found for each distinct query vector into the top ``k`` rows for each query id."""
    # At most k + 1 rows are needed per node of duplicate vectors, and per query vector.
    top_members = materialize(
        top_k_per_group(members, ["node"], ["vec_id"], k + 1).drop("position"),
        "members",
    )
    top_matches = top_k_per_group(
        scored_nodes.join(top_members, "node"),
        ["query"],
        [desc("score"), "vec_id"],
        k + 1,
    )
    sorted_matches = sort_array(collect_list(struct("position", "vec_id", "score")))
    top_matches = materialize(
        top_matches.groupBy("query").agg(sorted_matches.alias("best")), "nearest"
    )
    query_matches = salted_left_join(
        query_mapping.selectExpr("vec_id AS query_id", "query"), top_matches, ["query"]
    )
    non_self_matches = F.slice(
        F.filter("best", lambda row: row["vec_id"] != col("query_id")), 1, k
    )
    ranked = query_matches.select(
        "query_id", posexplode(non_self_matches).alias("place", "found")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "found.score"
    )


class _BeamSearch:
    """Message handlers for each step of a hop, run per query block or graph region."""

    def __init__(self, graph_blocks: int, dimensions: int, beam: int):
        self.graph_blocks = graph_blocks
        self.dimensions = dimensions
        self.beam = beam
        self.beams = blocks.top_k_dtype(beam)
        self.traveller = np.dtype(
            [
                ("query", "<i8"),
                ("floor", "<f8"),
                ("vector", "<f8", (dimensions,)),
                ("visits", "<i8", (beam,)),
            ]
        )

    def enter(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        """Pick each query's entry nodes by cosine similarity from one block, which acts as a random sample."""
        queries = self._matrix(receive, "questions")
        vectors = self._matrix(receive, "vectors")
        unit_vectors = (
            vectors / np.hypot.reduce(vectors, axis=1, initial=0)[:, None]
        ).T
        n_entries = min(_ENTRY_NODES, len(vectors))
        query_batches = np.array_split(
            queries, math.ceil(len(queries) / _QUERIES_PER_MATMUL) or 1
        )
        entries = np.concatenate(
            [
                np.argpartition(batch @ unit_vectors, -n_entries)[:, -n_entries:]
                for batch in query_batches
            ]
        )
        slots = np.arange(entries.size) // n_entries
        entries = entries.ravel()
        nodes = (block % self.graph_blocks << SLOT_BITS) + entries
        candidates = records(
            _CANDIDATE_DTYPE,
            slots,
            nodes,
            _inner_products(queries, slots, vectors, entries),
        )
        yield from self._advance(
            block,
            queries,
            blocks.empty_top_k_lists(len(queries), self.beam),
            candidates,
        )

    def follow(self, _: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        """Expand each query's frontier within this region and emit the candidates that would enter its beam."""
        nodes = receive("nodes", "<i8")
        vectors = self._matrix(receive, "vectors")
        sources = receive("sources", "<i8")
        bounds = receive("bounds", "<i4")
        targets = receive("targets", "<i4")
        active_queries = receive("travellers", self.traveller)
        batch_size = math.ceil(_VISITS_PER_BATCH / self.beam)
        for start in range(0, len(active_queries), batch_size):
            batch = active_queries[start : start + batch_size]
            is_valid = batch["visits"] != NO_NODE
            frontier = batch["visits"][is_valid]
            source_indices = np.searchsorted(sources[:-1], frontier)
            n_links = np.where(
                sources[source_indices] == frontier,
                bounds[source_indices + 1] - bounds[source_indices],
                0,
            )
            pairs = (
                np.repeat(np.nonzero(is_valid)[0] << 32, n_links)
                | targets[concat_ranges(bounds[source_indices], n_links)]
            )
            pairs = sorted_distinct(pairs)
            query_indices = pairs >> 32
            node_indices = pairs & 0xFFFFFFFF
            scores = _inner_products(
                batch["vector"].copy(), query_indices, vectors, node_indices
            )
            selected = np.flatnonzero(scores > batch["floor"][query_indices])
            selected = selected[
                blocks.top_k_per_row(
                    query_indices[selected],
                    node_indices[selected],
                    scores[selected],
                    self.beam,
                )[0]
            ]
            to_block, to_slot = decode_node_ids(batch["query"][query_indices[selected]])
            yield pack_messages(
                "offers",
                to_block,
                records(
                    _CANDIDATE_DTYPE,
                    to_slot,
                    nodes[node_indices[selected]],
                    scores[selected],
                ),
            )

    def accept(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        queries = self._matrix(receive, "questions")
        yield from self._advance(
            block,
            queries,
            receive("beams", self.beams),
            receive("offers", _CANDIDATE_DTYPE),
        )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beams, offsets = flatten(batch["records"], self.beams)
            base_ids = (
                batch["block"].to_numpy().astype(np.int64) << SLOT_BITS
            ) - offsets[:-1]
            queries = base_ids[offsets_to_row_indices(offsets)] + np.arange(len(beams))
            is_valid = beams["nodes"] != NO_NODE
            columns = [
                queries[np.nonzero(is_valid)[0]],
                beams["nodes"][is_valid],
                beams["scores"][is_valid],
            ]
            yield pa.record_batch(columns, ["query", "node", "score"])

    def _advance(
        self, block: int, queries: np.ndarray, beams: np.ndarray, candidates: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Merge the candidates into the beams, then emit the beams and each active query with its frontier."""
        beams = blocks.update_top_k(beams, candidates)
        yield pack_messages("beams", block, beams)
        slots = np.flatnonzero(beams["fresh"].any(axis=1))
        frontier = np.sort(
            np.where(beams["fresh"][slots], beams["nodes"][slots], NO_NODE)
        )
        fields = (
            (block << SLOT_BITS) + slots,
            beams["scores"][slots, -1],
            queries[slots],
            frontier,
        )
        yield pack_messages("travellers", block, records(self.traveller, *fields))

    def _matrix(self, receive: Receive, kind: str) -> np.ndarray:
        return receive(kind, "<f8").reshape(-1, self.dimensions)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _PAIRS_PER_PRODUCT):
        pairs = slice(start, start + _PAIRS_PER_PRODUCT)
        products[pairs] = np.einsum(
            "ij,ij->i", left.take(left_rows[pairs], 0), right.take(right_rows[pairs], 0)
        )
    return products
