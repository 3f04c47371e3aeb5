"""Helpers for rebatching Arrow data within Spark tasks to keep per-batch memory usage low."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinetrace.llm.arrays import is_run_start

SLICE_BYTES = 1 << 19
BATCH_BYTES = 8 << 20
_ROW_BYTES = 256
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES`` if unset. Tasks hold several copies of each text batch."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about ``slice_bytes`` of data in the ``text`` column. Rows are never split."""
    sizes = (
        pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_BYTES
    )
    starts = np.flatnonzero(is_run_start(np.cumsum(sizes) // slice_bytes))
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. Input must be sorted by a non-null integer key."""
    buffer = []
    for batch in filter(len, batches):
        last_group_start = int(np.flatnonzero(is_run_start(batch[key].to_numpy()))[-1])
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield _concat_with_group_offsets(
                [*buffer, batch.slice(0, last_group_start)], key
            )
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield _concat_with_group_offsets(buffer, key)


def _concat_with_group_offsets(
    batches: list[pa.RecordBatch], key: str
) -> tuple[pa.RecordBatch, np.ndarray]:
    batch = pa.concat_batches(batches)
    return batch, np.append(
        np.flatnonzero(is_run_start(batch[key].to_numpy())), len(batch)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields mappings of column names to lists, NumPy or Arrow arrays."""
    set_default_batch_limit(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` derives from it, one value per row. Does not shuffle."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"
    ]

    def process_partition(batches):
        for batch in batches:
            for chunk in iter_text_slices(batch, slice_bytes):
                yield {
                    **dict(zip(chunk.column_names, chunk.columns, strict=True)),
                    **func(chunk["text"]),
                }

    return map_batches(df, process_partition, ", ".join([*passthrough_fields, ddl]))
