"""Cluster near-duplicate documents using a chosen-path similarity join over MinHash signatures.

Documents with identical shingle sets are first deduplicated to one representative, so a million copies cost
one row. ``chosen_path`` groups the representatives into candidate clusters, ``circles`` verifies candidate pairs
on their full shingle sets, and ``components`` computes the connected components of the resulting edges. There are
no false positive edges, and a true edge is missed with probability at most ``1 - ChosenPathConfig.recall``.
Shingles are compared by 64-bit hash.

Edge cases: null texts, texts without words and rows without an id never match. A text shorter than one shingle
counts as a single shingle, and long texts are not truncated. Rows are deduplicated by id, keeping one with the
longest text. Empty input produces an empty result. Other columns are ignored, and ``drop_near_duplicates``
preserves them.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.batches import Columns, map_texts
from kinetrace.llm.chosen_path import ChosenPathConfig, find_candidate_clusters
from kinetrace.llm.circles import BlockSize, confirm_links
from kinetrace.llm.components import connected_components
from kinetrace.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    aggregate_for_skew_join,
    filter_by_ids,
    exclude_ids,
)
from kinetrace.llm.shingles import SimilarityConfig, minhash, shingle_sets
from kinetrace.storage import materialize_to_parquet


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, forest: ChosenPathConfig
) -> DataFrame:
    multipliers = forest.multipliers()

    def sketch_batch(texts: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        signatures = minhash(shingles, offsets, multipliers)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "signature": [signature.tobytes() for signature in signatures],
            "sketch": [
                low_bytes.tobytes() for low_bytes in signatures.astype(np.uint8)
            ],
        }

    return map_texts(
        texts,
        sketch_batch,
        "n_shingles bigint, digest binary, signature binary, sketch binary",
    )


def _cluster_documents(
    texts: DataFrame,
    similarity: SimilarityConfig,
    forest: ChosenPathConfig,
    block: BlockSize,
) -> DataFrame:
    sketches = materialize_to_parquet(
        _compute_sketches(texts, similarity, forest), "sketches"
    )
    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    duplicate_digests = aggregate_for_skew_join(
        valid_sketches, "digest", original=F.min("doc_id"), n=F.count("*")
    ).filter("n > 1")
    duplicates = (
        valid_sketches.join(duplicate_digests, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )
    duplicates = materialize_to_parquet(duplicates, "copies")

    candidates = find_candidate_clusters(
        exclude_ids(valid_sketches, duplicates), similarity.threshold, forest
    )
    candidates = materialize_to_parquet(
        candidates.join(valid_sketches.select("doc_id", "n_shingles"), "doc_id"),
        "circle-members",
    )
    edges = confirm_links(
        candidates,
        materialize_to_parquet(filter_by_ids(texts, candidates), "circle-texts"),
        similarity,
        block,
    )

    roots = connected_components(edges)
    duplicate_roots = duplicates.join(roots, F.col("original") == F.col("node"), "left")
    roots = roots.union(
        duplicate_roots.select("doc_id", F.coalesce("root", "original"))
    ).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ChosenPathConfig = ChosenPathConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` per document."""
    return _cluster_documents(
        deduplicate_by_id(select_id_and_text(docs)), similarity, forest, block
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ChosenPathConfig = ChosenPathConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_documents(select_id_and_text(docs), similarity, forest, block)
    return exclude_ids(
        docs,
        materialize_to_parquet(
            clusters.filter("not kept").select("doc_id"), "near-duplicates"
        ),
    )
