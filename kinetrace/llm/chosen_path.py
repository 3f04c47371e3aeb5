"""Candidate generation for a set similarity join, using Chosen Path trees.

Based on Christiani, Pagh and Sivertsen (2018), "Scalable and Robust Set Similarity Join". Each node samples a few
positions of the MinHash signature and, for each position, buckets its documents into child nodes by their token.
Similar documents share many tokens, so they are likely to share a path while dissimilar ones are separated.

A node becomes a leaf when it is small enough, and its signatures are then compared pairwise. Splitting also stops
at dense nodes, which retain most of their parent's documents: these are too similar for further splits to help.
Both cases produce candidate clusters, keyed by their minimum document id (``leader``), to be verified against
the full shingle sets. Candidate pairs are never materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.arrays import offsets_to_group_ids
from kinetrace.llm.batches import Columns, map_batches, rebatch_by_key
from kinetrace.llm.documents import aggregate_for_skew_join, filter_by_ids
from kinetrace.storage import materialize_to_parquet

TOKEN_BYTES = 4
MAX_TREES = 1000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Candidate search settings. Pairs above the similarity threshold have a higher recall than ``recall``."""

    recall: float = 0.99999
    """Minimum probability of finding a pair exactly at the threshold, regardless of tree depth."""
    n_tokens: int = 128
    leaf_docs: int = 256
    seed: int = 1

    def multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.n_tokens, dtype=np.uint64
            )
            | 1
        )

    def branches(self, threshold: float) -> int:
        """Return how many positions each node samples, so that a similar pair shares 1.5 children on average."""
        return math.ceil(1.5 / threshold)

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum matching tokens for a candidate pair. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds(threshold)),
                (1 - self.recall) / 10,
                "right",
            )
        )

    def n_trees(self, threshold: float) -> int:
        """Return the minimum number of independent trees needed to reach ``recall``.

        A pair's shared paths form a branching process, and a tree misses the pair if that process goes extinct.
        """
        match_pmf = self._agreement_odds(threshold)
        match_fraction = np.linspace(0, 1, self.n_tokens + 1)
        miss_prob = np.zeros_like(match_pmf)
        for _ in range(64):
            miss_prob = (1 - match_fraction * (1 - miss_prob)) ** self.branches(
                threshold
            )
        miss_prob[: self.least_agreement(threshold)] = 1
        for n_trees in range(1, MAX_TREES + 1):
            if match_pmf @ miss_prob**n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(
            f"a recall of {self.recall} is out of reach with {self.n_tokens} tokens"
        )

    def _agreement_odds(self, threshold: float) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        n = self.n_tokens
        return np.array(
            [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
        )


def find_candidate_clusters(
    signatures: DataFrame, threshold: float, config: ChosenPathConfig
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``votes``, the number of nodes that assigned the document to that leader.

    ``signatures`` is a materialized table of ``doc_id``, ``signature`` and ``sketch``. The sketch holds one byte per
    token, so it can overestimate signature agreement but never underestimate it. All trees are built together, level
    by level. A branching node is at most half the size of its parent, so the depth is logarithmic.
    """
    trees = F.explode(F.sequence(F.lit(1), F.lit(config.n_trees(threshold)))).alias(
        "tree"
    )
    parents = signatures.select("*", trees).withColumns(
        {"node": F.xxhash64(F.lit(config.seed), "tree"), "size": F.lit(2**62)}
    )
    levels = []
    while True:
        paths = _expand_child_nodes(
            parents, config.branches(threshold), config.n_tokens
        )
        levels.append(
            materialize_to_parquet(
                paths.drop("parent_size").join(
                    _find_multi_doc_nodes(paths, config.leaf_docs), "node"
                ),
                "nodes",
            )
        )
        branching = levels[-1].filter("fate = 'branch'")
        if branching.count() == 0:
            break
        parents = branching.join(filter_by_ids(signatures, branching), "doc_id")

    members = reduce(DataFrame.union, levels)
    leaves = (
        members.filter("fate = 'leaf'")
        .join(signatures, "doc_id")
        .select("node", "doc_id", "sketch")
    )
    min_matches = config.least_agreement(threshold)
    leaf_candidates = map_batches(
        leaves.repartition("node").sortWithinPartitions("node", "doc_id"),
        lambda batches: _compare_leaves(batches, min_matches),
        "leader bigint, doc_id bigint",
    )
    dense_candidates = members.filter("fate = 'dense'").select("leader", "doc_id")
    return (
        leaf_candidates.union(dense_candidates)
        .groupBy("leader", "doc_id")
        .agg(F.count("*").alias("votes"))
    )


def _expand_child_nodes(
    parents: DataFrame, n_branches: int, n_tokens: int
) -> DataFrame:
    def hash_child_node(branch: int) -> Column:
        branch_hash = F.xxhash64("node", F.lit(branch))
        byte_offset = F.pmod(branch_hash, F.lit(n_tokens)) * TOKEN_BYTES
        return F.xxhash64(
            branch_hash, F.substring("signature", byte_offset + 1, TOKEN_BYTES)
        )

    nodes = F.explode(F.array(*map(hash_child_node, range(n_branches))))
    return parents.select(
        "doc_id", F.col("size").alias("parent_size"), nodes.alias("node")
    )


def _find_multi_doc_nodes(paths: DataFrame, max_leaf_docs: int) -> DataFrame:
    """Return the nodes with more than one document, classified as leaf, dense or branch."""
    size = F.count("*")
    node_type = (
        F.when(size <= max_leaf_docs, "leaf")
        .when(2 * size > F.max("parent_size"), "dense")
        .otherwise("branch")
    )
    return aggregate_for_skew_join(
        paths, "node", size=size, fate=node_type, leader=F.min("doc_id")
    ).filter("size > 1")


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[Columns]:
    """Compare sketches pairwise within each leaf and yield the connected components of matching documents."""
    for batch, offsets in rebatch_by_key(batches, "node"):
        tokens = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        rows = np.arange(len(batch))
        leaf_end = offsets[1:][offsets_to_group_ids(offsets)]
        roots = rows.copy()
        for distance in range(1, np.diff(offsets).max()):
            rows = rows[rows + distance < leaf_end[rows]]
            unmerged = rows[roots[rows] != roots[rows + distance]]
            n_matches = (tokens[unmerged] == tokens[unmerged + distance]).sum(
                axis=1, dtype=np.uint16
            )
            matched = unmerged[n_matches >= min_matches]
            roots = _union_pairs(roots, matched, matched + distance)
        doc_ids = batch["doc_id"].to_numpy()
        is_clustered = np.bincount(roots)[roots] > 1
        yield {"leader": doc_ids[roots[is_clustered]], "doc_id": doc_ids[is_clustered]}


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs of rows with union-find and return each row's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
