"""Benchmark decontamination: find documents that contain an exact or near-exact copy of a benchmark item.

The benchmark is indexed once and sent to the tasks, so the corpus is scanned without a shuffle. A sliding window
of each item size is moved over the text one word at a time. Windows that provably overlap too little with the
benchmark are pruned. The rest are embedded by ``edit_embedding`` and looked up by multiple LSH keys, and each
collision is verified with the exact edit distance.

Edge cases: null and empty texts on either side never match, nor do items shorter than ``MatchConfig.min_words``
words. Long texts are not truncated. Rows that share an id, including null, are flagged together, but each is
dropped or kept based on its own text. An empty corpus or benchmark gives no matches. Other columns are ignored,
and ``drop_contaminated`` preserves them.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.batches import (
    Columns,
    set_default_batch_limit,
    map_batches,
    iter_text_slices,
)
from kinetrace.llm.documents import select_id_and_text, exclude_ids
from kinetrace.llm.passage_index import MatchConfig, PassageIndex
from kinetrace.llm.words import tokenize_alphanumeric
from kinetrace.storage import materialize_to_parquet

log = logging.getLogger(__name__)

INDEX_BYTES = 4 << 20
_SLICE_BYTES = 2 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return a materialized table with the closest match of each benchmark passage in each row that contains it.

    Columns: ``doc_id``, ``item_id``, the passage's ``n_words``, ``n_edits``, and ``start`` and ``end`` as UTF-8 byte
    offsets into the text. Each index holds about ``index_bytes`` of items, which limits the data sent to the tasks.
    A larger benchmark is partitioned, and the corpus is scanned once per partition.
    """
    return _search_partitions(
        select_id_and_text(docs), _partition_benchmark(benchmark, index_bytes), config
    )


def _partition_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash them into one or more partitions of about ``index_bytes`` each."""
    items = benchmark.select("item_id", F.col("text").cast("string"))
    n_partitions = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / index_bytes
        ),
    )
    items = items.filter("text != ''").distinct()
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    return [items.filter(partition_id == i) for i in range(n_partitions)]


def _build_index(
    items: DataFrame, config: MatchConfig
) -> tuple[pa.Array, PassageIndex]:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    index = PassageIndex(item_texts, config)
    if n_short := len(item_ids) - len(set(index.item)):
        log.warning(
            "%d benchmark items have under %d words and are not searched",
            n_short,
            config.min_words,
        )
    return item_ids, index


def _search_partitions(
    texts: DataFrame, partitions: Sequence[DataFrame], config: MatchConfig
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            materialize_to_parquet(_search(texts, partition, config), "leaks")
            for partition in partitions
        ],
    )


def _search(texts: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    item_ids, index = _build_index(items, config)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch, _SLICE_BYTES)
        ):
            row_idx, item_idx, *match_values = (
                np.array(
                    [*index.search(tokenize_alphanumeric(chunk["text"]))], np.int64
                )
                .reshape(-1, 6)
                .T
            )
            match_columns = dict(
                zip(("n_words", "n_edits", "start", "end"), match_values)
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_idx),
                "item_id": item_ids.take(item_idx),
                **match_columns,
            }

    item_id_ddl = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    return map_batches(
        texts,
        search_batches,
        f"doc_id bigint, {item_id_ddl}, n_words int, n_edits int, start int, end int",
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and closest match (``item_id``, ``n_edits``)."""
    leak_stats = leaks.groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("n_edits", "item_id")).alias("closest"),
    )
    return (
        select_id_and_text(docs)
        .join(leak_stats, F.expr("doc_id <=> leaked_id"), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.n_edits",
        )
    )


def _is_clean(text: Column, index: PassageIndex) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_flags = []
        for chunk in iter_text_slices(pa.record_batch({"text": texts}), _SLICE_BYTES):
            contaminated_rows = {
                row for row, *_ in index.search(tokenize_alphanumeric(chunk["text"]))
            }
            clean_flags += [row not in contaminated_rows for row in range(len(chunk))]
        return pa.array(clean_flags, pa.bool_())

    return is_clean(text)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that contain a benchmark passage, preserving all columns.

    If the benchmark fits in one index, this is a filter: one scan and no shuffle, however many rows are contaminated.
    Any additional partitions are searched first, and the matching texts are removed by their 64-bit hashes.
    """
    set_default_batch_limit(docs.sparkSession)
    text = F.col("text").cast("string")
    first_partition, *other_partitions = _partition_benchmark(benchmark, index_bytes)
    if other_partitions:
        hashed = docs.select(F.xxhash64(text).alias("doc_id"), text)
        docs = exclude_ids(
            docs,
            _search_partitions(hashed, other_partitions, config),
            by=F.xxhash64(text),
        )
    _, index = _build_index(first_partition, config)
    return docs.filter(_is_clean(text, index))
