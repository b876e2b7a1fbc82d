"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random neighbours, each iteration
joins every node with its forward and reverse neighbours and their vectors, scores all pairs among them,
and sends the best pairs to both endpoints as candidates. Neighbourhoods have a fixed size, so a hub
costs no more than any other node. Every iteration is materialized to truncate the lineage.

The graph links vectors by cosine similarity. Linking by inner product would connect every node to the
few vectors with the largest norms and leave the rest unreachable.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tallyworks.llm import vector_blocks as blocks
from tallyworks.llm.arrays import mix64, sorted_distinct
from tallyworks.llm.vector_blocks import (
    NO_NODE,
    SLOT_BITS,
    Receive,
    pack_messages,
    records,
    decode_node_ids,
)
from tallyworks.operators.totals import salted_join
from tallyworks.sources.workspace import materialize

DEGREE = 48
MAX_ITERATIONS = 30
# NN-descent has converged when an iteration updates at most this fraction of the links.
TOLERANCE = 0.02

_NODES_PER_MATMUL = 64
_CANDIDATES_PER_LOCAL_JOIN = 6
# A block exceeds this many pairs only if many scores tie. The pairs are then sent in several batches.
_PAIRS_PER_LOAD = 6 << 20
_REQUEST_DTYPE = np.dtype([("slot", "<u2"), ("block", "<i4")])
_BACKLINK_DTYPE = np.dtype([("slot", "<u2"), ("node", "<i8"), ("fresh", "?")])
_CANDIDATE_DTYPE = np.dtype([("slot", "<u2"), ("node", "<i8"), ("score", "<f4")])


class NeighbourGraph(NamedTuple):
    """A materialized index. ``members`` maps each ``vec_id`` to its ``node``; identical vectors share a node.

    ``vectors`` and ``links`` have one message per block, with a vector and ``2 * degree`` links per node.
    """

    members: DataFrame
    vectors: DataFrame
    links: DataFrame
    n_blocks: int
    dimensions: int
    degree: int


def build_neighbour_graph(
    embeddings: DataFrame, degree: int = DEGREE, tolerance: float = TOLERANCE
) -> NeighbourGraph:
    """Build a graph index from the ``vec_id`` and ``embedding`` columns.

    Rows with a null id are dropped, as are vectors that are null, all zeros or contain a null or non-finite
    component. Shorter vectors are zero-padded, rows are deduplicated and other columns are ignored.
    Empty input produces an empty index.
    """
    rows = blocks.filter_valid_vectors(embeddings)
    dimensions = rows.agg(F.max(size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", blocks.resize_vector(dimensions))
    vector_counts = materialize(rows.groupBy("vector").count(), "vectors")
    n_blocks = blocks.required_block_count(n_nodes := vector_counts.count(), dimensions)
    nodes = materialize(blocks.assign_node_ids(vector_counts, n_blocks), "nodes")
    members = salted_join(rows, nodes, ["vector"], "count").select("vec_id", "node")
    members = materialize(members.distinct(), "members")
    vectors = materialize(blocks.pack_vector_messages(nodes, "vectors"), "vectors")

    descent = _NNDescent(n_blocks, dimensions, degree)
    cogroup = blocks.cogroup_by_block
    state = initial_state = materialize(
        blocks.map_messages(descent.start, vectors), "descent"
    )
    for iteration in range(MAX_ITERATIONS):
        messages = blocks.map_messages(
            functools.partial(descent.announce, iteration),
            blocks.filter_by_kind(state, "lists"),
        )
        lookup_inputs = blocks.filter_by_kind(
            messages, "requests", "floors"
        ), blocks.filter_by_kind(initial_state, "directions")
        local_join_inputs = blocks.filter_by_kind(
            messages, "forward", "backward"
        ), cogroup(descent.deliver, n_blocks, *lookup_inputs)
        candidates = cogroup(
            functools.partial(descent.compare, iteration), n_blocks, *local_join_inputs
        )
        state = materialize(
            cogroup(
                descent.accept,
                n_blocks,
                candidates,
                blocks.filter_by_kind(state, "lists"),
            ),
            "descent",
        )
        if blocks.count_records(state, "changes") <= tolerance * n_nodes * min(
            degree, n_nodes
        ):
            break
    messages = blocks.map_messages(
        functools.partial(descent.announce, MAX_ITERATIONS),
        blocks.filter_by_kind(state, "lists"),
    )
    links = materialize(
        cogroup(
            descent.finish,
            n_blocks,
            blocks.filter_by_kind(messages, "forward", "backward"),
        ),
        "links",
    )
    return NeighbourGraph(members, vectors, links, n_blocks, dimensions, degree)


class _NNDescent:
    """Per-block message handlers for each step of an NN-descent iteration."""

    def __init__(self, n_blocks: int, dimensions: int, degree: int):
        self.n_blocks = n_blocks
        self.dimensions = dimensions
        self.degree = degree
        self.lists = blocks.top_k_dtype(degree)
        self.forward = np.dtype(
            [("nodes", "<i8", (degree,)), ("fresh", "?", (degree,))]
        )
        self.delivery = np.dtype(
            [("node", "<i8"), ("floor", "<f4"), ("direction", "<f2", (dimensions,))]
        )

    def start(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        vectors = receive("vectors", "<f8").reshape(-1, self.dimensions)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        yield pack_messages(
            "directions",
            block,
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("<f2"),
        )
        yield pack_messages(
            "lists", block, blocks.empty_top_k_lists(len(vectors), self.degree)
        )

    def announce(
        self, iteration: int, block: int, receive: Receive
    ) -> Iterator[pa.RecordBatch]:
        """Emit forward and reverse links, using random targets for missing links, and request the vectors."""
        neighbour_lists = receive("lists", self.lists)
        is_link = neighbour_lists["nodes"].ravel() != NO_NODE
        random_nodes = np.random.default_rng([iteration, block]).integers(
            self.n_blocks << SLOT_BITS, size=len(is_link)
        )
        targets = np.where(is_link, neighbour_lists["nodes"].ravel(), random_nodes)
        sources = (block << SLOT_BITS) + np.arange(len(targets)) // self.degree
        is_new = neighbour_lists["fresh"].ravel() | ~is_link
        sampled, _ = self._sample(
            iteration, np.unique(targets, return_inverse=True)[1], sources, is_new
        )
        to_block, to_slot = decode_node_ids(targets[sampled])
        yield pack_messages(
            "backward",
            to_block,
            records(_BACKLINK_DTYPE, to_slot, sources[sampled], is_new[sampled]),
        )
        yield pack_messages(
            "forward",
            block,
            records(self.forward, neighbour_lists["nodes"], neighbour_lists["fresh"]),
        )

        receiver_block, local_slot = decode_node_ids(
            sorted_distinct(
                to_block << SLOT_BITS | decode_node_ids(sources[sampled])[1]
            )
        )
        yield pack_messages(
            "requests", block, records(_REQUEST_DTYPE, local_slot, receiver_block)
        )
        # A node belongs to its own neighbourhood, so request its vector even if no node in its block links to it.
        owner_block, slot = decode_node_ids(
            sorted_distinct(np.append(targets[is_link], sources[:: self.degree]))
        )
        yield pack_messages(
            "requests",
            owner_block,
            records(_REQUEST_DTYPE, slot, np.full(len(slot), block)),
        )
        yield pack_messages(
            "floors", block, neighbour_lists["scores"][:, -1].astype("<f4")
        )

    def deliver(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        """Send each requested vector with the score threshold a candidate must exceed to enter that node's list."""
        requests = receive("requests", _REQUEST_DTYPE)
        unit_vectors = receive("directions", "<f2").reshape(-1, self.dimensions)
        request_keys = (
            requests["block"].astype(np.int64) << SLOT_BITS | requests["slot"]
        )
        request_keys = sorted_distinct(request_keys)
        thresholds = receive("floors", "<f4")
        for start in range(0, len(request_keys), len(thresholds)):
            receiver_block, slot = decode_node_ids(
                request_keys[start : start + len(thresholds)]
            )
            fields = (block << SLOT_BITS) + slot, thresholds[slot], unit_vectors[slot]
            yield pack_messages(
                "deliveries", receiver_block, records(self.delivery, *fields)
            )

    def compare(
        self, iteration: int, block: int, receive: Receive
    ) -> Iterator[pa.RecordBatch]:
        """Run the local join: score the pairs in each neighbourhood and send each node its best candidates."""
        neighbourhoods, is_new = self._neighbourhoods(iteration, receive)
        local_nodes = (block << SLOT_BITS) + np.arange(len(neighbourhoods))
        neighbourhoods = np.column_stack([local_nodes, neighbourhoods])
        is_new = np.pad(is_new, ((0, 0), (1, 0)))
        responses = receive("deliveries", self.delivery)
        responses = responses.take(np.argsort(responses["node"]))
        nodes = np.ascontiguousarray(responses["node"])
        node_indices = np.where(
            neighbourhoods == NO_NODE, NO_NODE, np.searchsorted(nodes, neighbourhoods)
        ).astype(np.int32)
        pairs = _find_candidate_pairs(
            node_indices, is_new, responses["direction"], responses["floor"].copy()
        )
        n_best = max(self.degree // min(self.n_blocks, 2), 1)
        for targets, candidates, scores in _batch_pairs(pairs):
            for _, chunk in blocks.chunk_by_row(targets, len(nodes)):
                selected = chunk[
                    blocks.top_k_per_row(
                        targets[chunk], candidates[chunk], scores[chunk], n_best
                    )[0]
                ]
                to_block, to_slot = decode_node_ids(nodes[targets[selected]])
                yield pack_messages(
                    "offers",
                    to_block,
                    records(
                        _CANDIDATE_DTYPE,
                        to_slot,
                        nodes[candidates[selected]],
                        scores[selected],
                    ),
                )

    def accept(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        neighbour_lists = blocks.update_top_k(
            receive("lists", self.lists), receive("offers", _CANDIDATE_DTYPE)
        )
        yield pack_messages("lists", block, neighbour_lists)
        yield pack_messages(
            "changes", block, np.zeros(neighbour_lists["fresh"].sum(), bool)
        )

    def finish(self, block: int, receive: Receive) -> Iterator[pa.RecordBatch]:
        yield pack_messages(
            "links", block, self._neighbourhoods(MAX_ITERATIONS, receive)[0]
        )

    def _neighbourhoods(
        self, iteration: int, receive: Receive
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's deduplicated forward and sampled reverse neighbours, and a mask of the new ones."""
        forward = receive("forward", self.forward)
        reverse = receive("backward", _BACKLINK_DTYPE)
        slots = reverse["slot"] % len(forward)
        sampled, ranks = self._sample(
            iteration, slots, reverse["node"], reverse["fresh"]
        )
        # Pack the ``fresh`` flag into the lowest bit so it stays with its node through the sort.
        encoded = np.full((len(forward), 2 * self.degree), 2 * NO_NODE)
        encoded[:, : self.degree] = forward["nodes"] * 2 + forward["fresh"]
        encoded[slots[sampled], self.degree + ranks] = (
            reverse["node"][sampled] * 2 + reverse["fresh"][sampled]
        )
        encoded.sort(axis=1)
        encoded[:, 1:][encoded[:, 1:] >> 1 == encoded[:, :-1] >> 1] = 2 * NO_NODE
        return encoded >> 1, encoded & 1 > 0

    def _sample(
        self, iteration: int, rows: np.ndarray, nodes: np.ndarray, is_new: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sample up to ``degree`` nodes per row, preferring new ones. The sample varies by iteration."""
        tiebreakers = (
            mix64(blocks.encode_pair_keys(rows + iteration, nodes).astype(np.uint64))
            / 2.0**64
        )
        return blocks.top_k_per_row(rows, nodes, is_new + tiebreakers, self.degree)


def _batch_pairs(pairs: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks of pairs column-wise, flushing each batch once it reaches ``_PAIRS_PER_LOAD`` pairs."""
    for first_chunk in pairs:
        batch, n_pairs = [first_chunk], len(first_chunk[0])
        while n_pairs < _PAIRS_PER_LOAD and (next_chunk := next(pairs, None)):
            batch.append(next_chunk)
            n_pairs += len(next_chunk[0])
        batch = [np.concatenate(column) for column in zip(*batch)]
        yield batch


def _find_candidate_pairs(
    node_indices: np.ndarray,
    is_new: np.ndarray,
    unit_vectors: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield targets, candidates and scores for pairs that include a new node and exceed the target's threshold."""
    width = node_indices.shape[1]
    for start in range(0, len(node_indices), _NODES_PER_MATMUL):
        members = node_indices[start : start + _NODES_PER_MATMUL]
        is_new_member = is_new[start : start + _NODES_PER_MATMUL]
        vectors = unit_vectors[members].astype(np.float32)
        is_valid = members != NO_NODE
        scores = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        scores[:, np.arange(width), np.arange(width)] = -np.inf
        is_candidate = (
            scores
            > np.where(is_valid, thresholds[members], np.float32(np.inf))[:, :, None]
        )
        is_candidate &= (
            is_new_member[:, :, None] | is_new_member[:, None, :]
        ) & is_valid[:, None, :]
        scores = scores.reshape(-1, width)
        is_candidate = is_candidate.reshape(-1, width)
        if len(
            overflow_rows := np.flatnonzero(
                is_candidate.sum(axis=1, dtype=np.uint16) > _CANDIDATES_PER_LOCAL_JOIN
            )
        ):
            masked_scores = np.where(
                is_candidate[overflow_rows], scores[overflow_rows], np.float32(-np.inf)
            )
            is_candidate[overflow_rows] = (
                masked_scores
                >= np.sort(masked_scores, axis=1)[:, -_CANDIDATES_PER_LOCAL_JOIN, None]
            )
        targets, candidates = np.divmod(np.flatnonzero(is_candidate), width)
        yield members.ravel()[targets], members[targets // width, candidates], scores[
            targets, candidates
        ]
