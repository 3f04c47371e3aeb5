"""DataFrame helpers shared by the operators, for filtering documents by id and preparing labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.storage import materialize_to_parquet

# Broadcast up to this many ids to avoid shuffling the texts. Larger id sets use a regular join.
MAX_BROADCAST_IDS = 2_000_000

# Replaces null ids in joins, because a plain bigint is a far more compact join key than a nullable one.
_NULL_ID_SENTINEL = -(2**63)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def with_precomputed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so Spark cannot inline them into a lambda and recompute them per element."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def aggregate_for_skew_join(
    df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by key, for joining back to rows whose keys may be skewed.

    Spark splits the skewed partitions of a join only if it shuffles both sides itself. Wrapping the grouping
    key in a struct hides from the planner that the aggregates are already partitioned.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(F.struct(*keys).alias("wrapped"))
        .agg(*agg_exprs)
        .select("wrapped.*", *aggregates)
    )


def _join_on_ids(
    docs: DataFrame, id_col: Column, ids: DataFrame, how: str
) -> DataFrame:
    def to_join_key(column: Column) -> Column:
        return F.coalesce(column.cast("bigint"), F.lit(_NULL_ID_SENTINEL))

    id_keys = ids.select(to_join_key(ids["doc_id"]).alias("listed_id"))
    lookup = F.broadcast(id_keys) if id_keys.count() <= MAX_BROADCAST_IDS else id_keys
    return docs.join(lookup, to_join_key(id_col) == lookup["listed_id"], how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, using a null-safe semi join. Evaluates ``ids`` twice."""
    return _join_on_ids(docs, docs["doc_id"], ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame, by: Column | None = None) -> DataFrame:
    """Drop the rows whose ``doc_id`` (or ``by``) is in ``ids``, using a null-safe anti join. Evaluates ``ids`` twice."""
    return _join_on_ids(docs, docs["doc_id"] if by is None else by, ids, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text. Rows with a null id are all kept."""
    ids = docs.select("doc_id").filter("doc_id is not null")
    duplicate_ids = ids.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize_to_parquet(duplicate_ids, "repeated-ids")
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    longest_row = F.max_by(F.struct(docs["*"]), F.struct(F.length(text), text)).alias(
        "row"
    )
    return exclude_ids(docs, duplicate_ids).union(
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Null and conflicting labels are dropped."""
    parsed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = parsed_labels.filter("doc_id is not null and label in (0, 1)")
    label_ranges = aggregate_for_skew_join(
        valid_labels, "doc_id", label=F.min("label"), highest=F.max("label")
    )
    return label_ranges.filter("label = highest").drop("highest")
