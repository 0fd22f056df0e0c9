"""Build size-bounded groups of token sets, each with its token union, and compare them within a task.

Sets of sizes a and b sharing i tokens meet the Jaccard threshold if 100 * i >= percent * (a + b - i).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chatmere.llm.arrays import lengths_to_offsets, find_sorted_indices, sorted_set
from chatmere.operators.joins import null_safe_join

# Target number of sets per group, and the total token budget, which reduces that number for large sets.
GROUP_SETS, GROUP_TOKENS = 512, 2**17
# A group's signature consists of this many of the smallest token hashes in its core.
SIGNATURE_TOKENS = 16

STORED_GROUP_SCHEMA = (
    "numbers array<bigint>, sizes array<bigint>, copies array<bigint>, union array<bigint>, cells binary, "
    "signature array<bigint>"
)
PROBE_SCHEMA = "token bigint, query_smallest bigint, query_largest bigint"
LINK_SCHEMA = "set_no bigint, links bigint, lowest bigint"
MATMUL_BATCH_COLUMNS = 8192


@dataclass(frozen=True)
class SetGroup:
    """Token sets with ids `numbers`. `cells[m, t]` is true if set m contains token t of the sorted `union`."""

    numbers: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, set_ids: np.ndarray, doc_counts: np.ndarray, sets: Sequence[np.ndarray]
    ) -> "SetGroup":
        """Build a group from token sets, their ids and the number of documents each represents."""
        union = sorted_set(np.concatenate(sets))
        membership = np.zeros((len(sets), len(union)), bool)
        for row, tokens in zip(membership, sets):
            row[np.searchsorted(union, tokens)] = True
        return cls(
            set_ids,
            np.array([len(tokens) for tokens in sets]),
            doc_counts,
            union,
            membership,
        )

    @classmethod
    def restore(cls, record: pa.StructScalar) -> "SetGroup":
        """Deserialize a group serialized by `stored`."""
        set_ids, sizes, doc_counts, union = (
            record[idx].values.to_numpy() for idx in range(4)
        )
        bits = np.frombuffer(record["cells"].as_buffer(), np.uint8).reshape(
            len(set_ids), -1
        )
        return cls(
            set_ids,
            sizes,
            doc_counts,
            union,
            np.unpackbits(bits, axis=1, count=len(union)).view(bool),
        )

    def stored(self) -> dict:
        """Serialize the group as a `STORED_GROUP_SCHEMA` struct."""
        packed = np.packbits(self.cells, axis=1).tobytes()
        return vars(self) | {
            "cells": packed,
            "signature": self.core()[:SIGNATURE_TOKENS],
        }

    def tokens(self, member_idx: int) -> np.ndarray:
        """Return the tokens of the set at the given index."""
        return self.union[self.cells[member_idx]]

    def only(self, selected: np.ndarray) -> "SetGroup":
        """Return a group containing only the selected sets."""
        membership = self.cells[selected]
        is_used = membership.any(axis=0)
        return SetGroup(
            self.numbers[selected],
            self.sizes[selected],
            self.copies[selected],
            self.union[is_used],
            membership[:, is_used],
        )

    def core(self) -> np.ndarray:
        """Return the tokens present in more than half of the sets, in ascending order."""
        return self.union[2 * self.cells.sum(axis=0) > len(self.numbers)]

    def close_to(self, core: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of sets close enough to the sorted `core` to be pairwise similar, even across groups."""
        overlap = self.cells[:, find_sorted_indices(core, self.union) >= 0].sum(axis=1)
        return (100 + percent) * (2 * overlap - len(core)) >= 2 * percent * self.sizes

    def probes(self, shared_tokens: np.ndarray, percent: int) -> dict[str, np.ndarray]:
        """Return probe tokens that find every other group with a set similar to, and no smaller than, a member.

        `shared_tokens` are the tokens that also occur in other groups, rarest first. This is prefix filtering:
        a match needs a minimum overlap of k tokens, so each member can skip its k - 1 most frequent ones.
        Each token is returned with the minimum and maximum size of the members that probe with it.
        """
        columns = np.searchsorted(self.union, shared_tokens)
        min_sizes = np.full(len(columns), self.sizes.max())
        max_sizes = np.zeros(len(columns), np.int64)
        for row, size in zip(self.cells, self.sizes):
            token_indices = np.flatnonzero(row[columns])
            min_overlap = -(-2 * percent * size // (100 + percent))
            prefix = token_indices[: max(len(token_indices) - min_overlap + 1, 0)]
            min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
            max_sizes[prefix] = np.maximum(max_sizes[prefix], size)
        is_probe = max_sizes > 0
        return {
            "token": shared_tokens[is_probe],
            "query_smallest": min_sizes[is_probe],
            "query_largest": max_sizes[is_probe],
        }

    def links_within(self, percent: int) -> dict[str, np.ndarray]:
        """Return the similarity links within this group, as `LINK_SCHEMA` columns."""
        adjacency = self._similar_to(self, percent)
        np.fill_diagonal(adjacency, False)
        return _summarize_links(adjacency, self.numbers, self.copies)

    def links_with(self, other: "SetGroup", percent: int) -> dict[str, np.ndarray]:
        """Return the similarity links between this group and `other`, as `LINK_SCHEMA` columns."""
        cross_matches = self._similar_to(other, percent)
        adjacency = np.pad(
            cross_matches, ((0, len(other.numbers)), (len(self.numbers), 0))
        )
        set_ids = np.append(self.numbers, other.numbers)
        doc_counts = np.append(self.copies, other.copies)
        return _summarize_links(adjacency | adjacency.T, set_ids, doc_counts)

    def _similar_to(self, other: "SetGroup", percent: int) -> np.ndarray:
        other_indices = find_sorted_indices(other.union, self.union)
        left = self.cells[:, other_indices >= 0]
        right = other.cells[:, other_indices[other_indices >= 0]]
        rows = other._may_hold_similar(self.sizes, left.sum(axis=1), percent)
        columns = self._may_hold_similar(other.sizes, right.sum(axis=1), percent)
        overlap = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, left.shape[1], MATMUL_BATCH_COLUMNS):
            batch = slice(start, start + MATMUL_BATCH_COLUMNS)
            product = (
                left[rows, batch].astype(np.float32)
                @ right[columns, batch].astype(np.float32).T
            )
            overlap[np.ix_(rows, columns)] += product.astype(np.int64)
        return (100 + percent) * overlap >= percent * np.add.outer(
            self.sizes, other.sizes
        )

    def _may_hold_similar(
        self, query_sizes: np.ndarray, union_overlap: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of queries that may match a member, using overlap with the union as an upper bound."""
        return (100 + percent) * union_overlap >= percent * (
            query_sizes + np.maximum(union_overlap, self.sizes.min())
        )


def assign_groups(sets_df: DataFrame, sets_per_group: int) -> DataFrame:
    """Assign each set a `group` by its `anchor`, salting large anchors to keep every group small."""
    load = greatest(col("n_shingles") / GROUP_TOKENS, lit(1 / sets_per_group))
    group_counts_df = sets_df.groupBy("anchor").agg(ceil(F.sum(load)).alias("parts"))
    group_id = xxhash64("anchor", pmod(xxhash64("set_no"), "parts"))
    return (
        null_safe_join(sets_df, group_counts_df, ["anchor"])
        .withColumn("group", group_id)
        .drop("parts")
    )


def aggregate_groups(
    members_df: DataFrame,
    column: str,
    to_sets: Callable[[pa.Array], Sequence[np.ndarray]],
) -> DataFrame:
    """Return each `group` with its `anchor` and `content`: the serialized sets `to_sets` builds from `column`."""

    @arrow_udf(STORED_GROUP_SCHEMA)
    def build_groups(member_lists: pa.Array) -> pa.Array:
        set_ids, doc_counts, values = member_lists.flatten().flatten()
        set_ids, doc_counts, sets = (
            set_ids.to_numpy(),
            doc_counts.to_numpy(),
            to_sets(values),
        )
        slices = starmap(
            slice, pairwise(lengths_to_offsets(member_lists.value_lengths().to_numpy()))
        )
        return pa.array(
            [
                SetGroup.of(set_ids[rows], doc_counts[rows], sets[rows]).stored()
                for rows in slices
            ]
        )

    grouped_df = members_df.groupBy("group", "anchor").agg(
        collect_set(struct("set_no", "copies", column)).alias("members")
    )
    return grouped_df.select(
        "group", "anchor", build_groups("members").alias("content")
    )


def _summarize_links(
    adjacency: np.ndarray, set_ids: np.ndarray, doc_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce pairs to each linked set's count of linked documents and its connected component's minimum id."""
    component_ids, previous_ids = set_ids, None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, component_ids[:, None]).min(axis=1),
            component_ids,
        )
    n_links = adjacency @ doc_counts
    return {
        "set_no": set_ids[n_links > 0],
        "links": n_links[n_links > 0],
        "lowest": component_ids[n_links > 0],
    }
