"""Exact verification of candidate clusters of any size, giving a forest with the same components as all similar pairs.

A cluster that fits in one task is verified there. A larger one is split into blocks, and each block is verified
together with the cluster centre, its most representative document. This connects a group of near-duplicates in
linear time. Only members that are not connected to the centre, but share enough shingles to match some other
member, are then compared with every other block. That last step is quadratic in the number of such members, but
it is distributed over tasks of bounded size and loses no matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.arrays import counts_to_offsets, offsets_to_group_ids
from kinetrace.llm.batches import Columns, map_batches, iter_text_slices, rebatch_by_key
from kinetrace.llm.documents import aggregate_for_skew_join
from kinetrace.llm.shingles import SimilarityConfig, cluster_by_jaccard, shingle_sets
from kinetrace.storage import materialize_to_parquet

_COMBINED_BYTES = 4 << 20


@dataclass(frozen=True)
class BlockSize:
    """Approximate size of one block of a candidate cluster. Does not affect the results."""

    docs: int = 1000
    shingles: int = 1_000_000

    def blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the cluster's rows matching ``condition``."""
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
        return F.ceil(
            F.greatest(F.count_if(condition) / self.docs, n_shingles / self.shingles)
        )


def confirm_links(
    clusters: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
) -> DataFrame:
    """Return the ``doc_id`` and ``linked_id`` pairs that are connected by verified links.

    ``clusters`` is a materialized table of ``leader``, ``doc_id``, ``votes`` and ``n_shingles``. ``texts`` is a
    materialized table of ``doc_id`` and ``text`` for the same documents.
    """
    centre = F.max(F.struct("votes", "doc_id"))["doc_id"]
    cluster_stats = aggregate_for_skew_join(
        clusters, "leader", n_blocks=block_size.blocks_for(F.lit(True)), centre=centre
    )
    split_clusters = materialize_to_parquet(
        cluster_stats.filter("n_blocks > 1"), "divided-circles"
    )
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    all_blocks = F.expr("sequence(0, n_blocks - 1)")
    blocks = F.when(F.col("doc_id") == F.col("centre"), all_blocks).otherwise(own_block)
    assignments = clusters.join(split_clusters, "leader", "left").select(
        "leader", "doc_id", F.explode(blocks).alias("meeting")
    )
    links = materialize_to_parquet(
        _verify_block_pairs(assignments, texts, similarity), "links"
    )

    if split_clusters.count():
        members = _with_reachability(clusters.join(split_clusters, "leader"), links)
        assignments = _pair_unlinked_blocks(
            _filter_linkable_members(
                materialize_to_parquet(members, "reach"), texts, similarity, block_size
            ),
            block_size,
        )
        links = links.union(_verify_block_pairs(assignments, texts, similarity))
    return links.select("doc_id", "linked_id")


def _verify_block_pairs(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each linked document to the minimum id of its component within its comparison group (``meeting``)."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_key(batches, "meeting"):
            set_iter = _iter_shingle_sets(batch, similarity.shingle_words)
            roots = np.arange(len(batch))
            for start, end in pairwise(offsets.tolist()):
                group_sets = [next(set_iter) for _ in range(end - start)]
                set_offsets = counts_to_offsets(
                    [len(shingles) for shingles in group_sets]
                )
                roots[start:end] = start + cluster_by_jaccard(
                    np.concatenate(group_sets), set_offsets, similarity
                )
            doc_ids = batch["doc_id"].to_numpy()
            is_linked = np.bincount(roots)[roots] > 1
            leaders = batch["leader"].filter(is_linked)
            yield {
                "leader": leaders,
                "doc_id": doc_ids[is_linked],
                "linked_id": doc_ids[roots[is_linked]],
            }

    assigned_texts = assignments.withColumn(
        "meeting", F.xxhash64("leader", "meeting")
    ).join(texts, "doc_id")
    sorted_texts = assigned_texts.repartition("meeting").sortWithinPartitions(
        "meeting", "doc_id"
    )
    return map_batches(
        sorted_texts, verify_batches, "leader bigint, doc_id bigint, linked_id bigint"
    )


def _iter_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    for chunk in iter_text_slices(batch):
        shingles, offsets = shingle_sets(chunk["text"], shingle_words)
        yield from (shingles[start:end] for start, end in pairwise(offsets.tolist()))


def _with_reachability(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``reached`` flag for members that are connected to the cluster centre within their block."""
    centres = members.filter("doc_id = centre").select("leader", "doc_id")
    centre_components = links.join(centres, ["leader", "doc_id"]).select(
        "leader", "linked_id"
    )
    reached = (
        links.join(centre_components, ["leader", "linked_id"], "left_semi")
        .select("leader", "doc_id")
        .distinct()
    )
    flagged = members.join(
        reached.withColumn("reached", F.lit(True)), ["leader", "doc_id"], "left"
    )
    return flagged.select(
        "leader", "doc_id", "n_shingles", F.col("reached").isNotNull().alias("reached")
    )


def _filter_linkable_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
) -> DataFrame:
    """Keep clusters with unreached members, pruning any member with too many exclusive shingles to match."""
    cluster_stats = aggregate_for_skew_join(
        members, "leader", smallest=F.min("n_shingles"), closed=F.every("reached")
    )
    members = members.join(cluster_stats.filter("not closed"), "leader")
    n_partitions = math.ceil(
        (members.agg(F.sum("n_shingles")).first()[0] or 1) / block_size.shingles
    )
    exclusive_counts = _count_exclusive_shingles(
        texts.join(members, "doc_id", "left_semi"),
        similarity.shingle_words,
        n_partitions,
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    is_linkable = similarity.is_reached(
        n_shared, F.col("n_shingles"), F.greatest(n_shared, "smallest")
    )
    return materialize_to_parquet(
        members.join(exclusive_counts, "doc_id", "left").filter(is_linkable),
        "able-to-link",
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, n_partitions: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``: the number of its shingles that occur in no other input text.

    Shingles are deduplicated within each slice of texts before the shuffle, with one array per hash range partition.
    """

    def combine_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch, _COMBINED_BYTES)
        ):
            shingles, doc_offsets = shingle_sets(chunk["text"], shingle_words)
            distinct, first_idx, doc_freq = np.unique(
                shingles, return_index=True, return_counts=True
            )
            partition_ids, starts = np.unique(
                (distinct >> 32) * n_partitions >> 32, return_index=True
            )
            exclusive_doc_ids = pa.array(
                chunk["doc_id"].to_numpy()[
                    offsets_to_group_ids(doc_offsets)[first_idx]
                ],
                mask=doc_freq > 1,
            )
            offsets = np.append(starts, len(distinct))
            yield {
                "part": partition_ids,
                "shingles": pa.ListArray.from_arrays(offsets, distinct.view(np.int64)),
                "sole_holders": pa.ListArray.from_arrays(offsets, exclusive_doc_ids),
            }

    def count_exclusive(partition: pa.Table) -> pa.Table:
        _, first_idx, n_lists = np.unique(
            pc.list_flatten(partition["shingles"]),
            return_index=True,
            return_counts=True,
        )
        doc_ids = (
            pc.list_flatten(partition["sole_holders"])
            .take(first_idx[n_lists == 1])
            .drop_null()
        )
        return pa.table(doc_ids.value_counts().flatten(), ["doc_id", "n"])

    combined = map_batches(
        texts,
        combine_shingles,
        "part bigint, shingles array<bigint>, sole_holders array<bigint>",
    )
    partial_counts = combined.groupBy("part").applyInArrow(
        count_exclusive, "doc_id bigint, n bigint"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n").alias("n_private"))


def _pair_unlinked_blocks(members: DataFrame, block_size: BlockSize) -> DataFrame:
    """Build comparison groups pairing each block of unreached members with every block of its cluster, itself included."""
    is_reached = F.col("reached")
    block_counts = aggregate_for_skew_join(
        members,
        "leader",
        n_open=block_size.blocks_for(~is_reached),
        n_reached=block_size.blocks_for(is_reached),
    )
    doc_hash = F.xxhash64("doc_id")
    n_unreached_blocks = F.col("n_open")
    own_block = F.when(
        is_reached, n_unreached_blocks + F.pmod(doc_hash, "n_reached")
    ).otherwise(F.pmod(doc_hash, n_unreached_blocks))
    n_pairs = F.when(is_reached, n_unreached_blocks).otherwise(
        n_unreached_blocks + F.col("n_reached")
    )
    return (
        members.join(block_counts.filter("n_open > 0"), "leader")
        .select(
            "leader",
            "doc_id",
            own_block.alias("own"),
            F.explode(F.sequence(F.lit(0), n_pairs - 1)).alias("partner"),
        )
        .select(
            "leader", "doc_id", F.sort_array(F.array("own", "partner")).alias("meeting")
        )
    )
