"""Groups of similar sets, stored as the union of their tokens and a sparse member-token matrix."""

import zlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
    sorted_distinct,
)

GROUP_SCHEMA = "members array<bigint>, labels array<bigint>, sizes array<bigint>, tokens array<bigint>, cells binary"
PROBES_TYPE = (
    "array<struct<column bigint, label bigint, least_size bigint, reach bigint>>"
)
# Sentinel for any label other than the group's most common one.
MIXED_LABEL = -1

_CELLS_PER_CHUNK = 1 << 21


class TokenGroup(NamedTuple):
    """A group of ``members`` and their set ``sizes``. Members with equal ``labels`` are known to be connected.

    ``tokens`` is sorted. ``cells`` holds the nonzero entries of the member-token matrix as flat indices,
    ``member_idx * len(tokens) + token_idx``.
    """

    members: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, token_sets: list[np.ndarray]) -> "TokenGroup":
        """Build a group from sets of signed tokens, labelling each member with its own id."""
        sizes = np.array([len(tokens) for tokens in token_sets])
        tokens, token_idx = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            members,
            members,
            sizes,
            tokens,
            np.sort(
                offsets_to_row_indices(lengths_to_offsets(sizes)) * len(tokens)
                + token_idx
            ),
        )

    @classmethod
    def from_row(cls, row) -> "TokenGroup":
        """Deserialize a group from an Arrow struct matching ``GROUP_SCHEMA``."""
        deltas = np.frombuffer(zlib.decompress(row["cells"].as_py()), "<u4")
        return cls(
            *(row[name].values.to_numpy() for name in cls._fields[:-1]),
            np.cumsum(deltas, dtype=np.int64),
        )

    def as_row(self) -> dict:
        """Serialize to ``GROUP_SCHEMA``. Similar members have consecutive cells, whose deltas compress well."""
        return self._asdict() | {
            "cells": zlib.compress(np.diff(self.cells, prepend=0).astype("<u4"), 1)
        }

    def overlaps(self, token_mask: np.ndarray) -> np.ndarray:
        """Count how many of the selected tokens each member contains."""
        member_idx, token_idx = np.divmod(self.cells, len(self.tokens))
        return np.bincount(
            member_idx[token_mask[token_idx]], minlength=len(self.members)
        )

    def part(self, member_mask: np.ndarray, token_mask: np.ndarray) -> "TokenGroup":
        """Filter to the selected members and tokens, preserving the original set sizes."""
        member_idx, token_idx = np.divmod(self.cells, len(self.tokens))
        cell_mask = member_mask[member_idx] & token_mask[token_idx]
        cells = (
            lengths_to_offsets(member_mask)[member_idx[cell_mask]] * token_mask.sum()
            + lengths_to_offsets(token_mask)[token_idx[cell_mask]]
        )
        return TokenGroup(
            *(field[member_mask] for field in self[:3]), self.tokens[token_mask], cells
        )

    def only(self, member_mask: np.ndarray) -> "TokenGroup":
        """Filter to the selected members and the union of their tokens."""
        if member_mask.all():
            return self
        member_idx, token_idx = np.divmod(self.cells, len(self.tokens))
        return self.part(
            member_mask,
            np.bincount(token_idx[member_mask[member_idx]], minlength=len(self.tokens))
            > 0,
        )

    def inner_links(
        self, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both member indices and the similarity of each edge within the group."""
        shared = self.part(
            np.ones(len(self.members), bool),
            np.bincount(self.cells % len(self.tokens)) > 1,
        )
        rows, columns, similarities = _find_edges(shared, shared, threshold)
        return (
            rows[rows < columns],
            columns[rows < columns],
            similarities[rows < columns],
        )

    def labelled(self, threshold: Fraction) -> "TokenGroup":
        """Label each member with the first member of its connected component within the group."""
        if len(self.members) == 1:
            return self
        return self._replace(
            labels=self.members[
                _label_components(*self.inner_links(threshold)[:2], len(self.members))
            ]
        )

    def probes(
        self, group_counts: np.ndarray, columns: np.ndarray, threshold: Fraction
    ) -> list[dict]:
        """Use prefix filtering to select the token-group matrix columns to probe for candidate matches.

        Tokens are ordered by the number of groups containing them, then by column. The overlap of two sets
        is bounded by either set's suffix length from their first common token. This gives each token in a
        set a ``reach``: the maximum size of a matching set whose first common token it is. Late tokens,
        such as boilerplate, have a reach below the minimum size of a match and are not probed.
        """
        rank = np.argsort(np.lexsort((columns, group_counts)))
        member_idx, token_idx = np.divmod(self.cells, len(self.tokens))
        token_idx = token_idx[np.argsort(member_idx * len(rank) + rank[token_idx])]
        counts = np.bincount(member_idx, minlength=len(self.members))
        suffix_length = -concat_ranges(-counts, counts)
        size = self.sizes[member_idx]
        max_match_size = (
            suffix_length
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        label = np.where(
            self.labels == _most_common(self.labels), self.labels, MIXED_LABEL
        )[member_idx]
        prefix_idx = np.flatnonzero(_meets_threshold(suffix_length, threshold, size))
        prefix_idx = prefix_idx[
            np.lexsort((label[prefix_idx], columns[token_idx[prefix_idx]]))
        ]
        column = columns[token_idx[prefix_idx]]
        label = label[prefix_idx]
        run_starts = run_bounds(column, label)[:-1]
        bounds = np.minimum.reduceat(size[prefix_idx], run_starts), np.maximum.reduceat(
            max_match_size[prefix_idx], run_starts
        )
        probe_rows = np.column_stack(
            [column[run_starts], label[run_starts], *bounds]
        ).tolist()
        return [
            dict(zip(("column", "label", "least_size", "reach"), probe))
            for probe in probe_rows
        ]

    def qualifying(self, token_mask: np.ndarray, threshold: Fraction) -> "TokenGroup":
        """Filter to the selected tokens and the members that could meet the threshold on those tokens alone."""
        return self.part(
            _meets_threshold(self.overlaps(token_mask), threshold, self.sizes),
            token_mask,
        )


def find_edges_between(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return both member ids and the similarity of each edge between two groups."""
    left, right = _prune_groups(left, right, threshold)
    rows, columns, similarities = _find_edges(left, right, threshold)
    return left.members[rows], right.members[columns], similarities


def find_spanning_edges(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return (label, root) pairs, at most one per label, that preserve the connectivity between two groups.

    Pairs of members that share the most common label are already connected and are skipped.
    """
    left, right = _prune_groups(left, right, threshold)
    labels = np.concatenate([left.labels, right.labels])
    if len(left.members) == 0 or len(right.members) == 0:
        return labels[:0], labels[:0]
    is_left_common, is_right_common = np.split(
        labels == _most_common(labels), [len(left.labels)]
    )
    labels = sorted_distinct(labels)
    all_tokens = np.ones(len(left.tokens), bool)
    edges = []
    for left_mask, right_mask in (
        (~is_left_common, right.sizes > 0),
        (is_left_common, ~is_right_common),
    ):
        left_subset = left.part(left_mask, all_tokens)
        right_subset = right.part(right_mask, all_tokens)
        rows, columns, _ = _find_edges(left_subset, right_subset, threshold)
        edges.append(
            [
                np.searchsorted(labels, left_subset.labels)[rows],
                np.searchsorted(labels, right_subset.labels)[columns],
            ]
        )
    roots = labels[_label_components(*np.hstack(edges), len(labels))]
    return labels[labels != roots], roots[labels != roots]


def _prune_groups(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> tuple[TokenGroup, TokenGroup]:
    """Prune two groups to their common tokens and the members that could match across groups.

    A member's overlap with the other group's union is an upper bound on its overlap with any set in that group.
    """
    in_right = np.isin(left.tokens, right.tokens, True)
    in_left = np.isin(right.tokens, left.tokens, True)
    return left.qualifying(in_right, threshold), right.qualifying(in_left, threshold)


def _find_edges(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member indices and Jaccard similarity of each pair that meets the threshold.

    Both groups must have the same tokens.
    """
    intersection = np.zeros((len(left.members), len(right.members)), np.int64)
    if intersection.size:
        chunk_width = _CELLS_PER_CHUNK // max(intersection.shape) + 1
        for left_chunk, right_chunk in zip(
            _iter_dense_chunks(left, chunk_width),
            _iter_dense_chunks(right, chunk_width),
        ):
            intersection += (left_chunk @ right_chunk.T).astype(np.int64)
    union = left.sizes[:, None] + right.sizes - intersection
    edges = np.nonzero(_meets_threshold(intersection, threshold, union))
    return *edges, intersection[edges] / union[edges]


def _iter_dense_chunks(group: TokenGroup, chunk_width: int) -> Iterator[np.ndarray]:
    """Yield the member-token matrix as dense binary chunks of up to ``chunk_width`` columns."""
    member_idx, token_idx = np.divmod(group.cells, max(len(group.tokens), 1))
    for start in range(0, len(group.tokens), chunk_width):
        chunk = np.zeros(
            (len(group.members), min(len(group.tokens) - start, chunk_width)),
            np.float32,
        )
        in_chunk = (token_idx >= start) & (token_idx < start + chunk_width)
        chunk[member_idx[in_chunk], token_idx[in_chunk] - start] = 1
        yield chunk


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of a small undirected graph with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _meets_threshold(
    overlap: np.ndarray, threshold: Fraction, total: np.ndarray
) -> np.ndarray:
    return overlap * threshold.denominator >= threshold.numerator * total


def _most_common(values: np.ndarray) -> int:
    values = np.sort(values)
    return values[is_run_start(values)][np.diff(run_bounds(values)).argmax()]
