"""Corpus pipeline from raw documents to training sequences: quality filter, deduplicate, decontaminate, pack.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema. See each operator's module for
how it handles nulls, empty and long texts, duplicate rows and empty tables.

Usage: ``python corpus_pipeline.py <tables> <output>``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.llm.co_training import fit_quality_model
from kinetrace.llm.decontamination import drop_contaminated
from kinetrace.llm.near_duplicates import drop_near_duplicates
from kinetrace.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from kinetrace.llm.repeats import remove_repeats
from kinetrace.llm.tokens import Vocabulary
from kinetrace.queries.tables import table
from kinetrace.session import session_builder
from kinetrace.sources.versions import VersionedStore
from kinetrace.storage import scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier."""
    return fit_quality_model(docs, table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with up to 20% of its words changed."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its sequence and offset."""
    return pack_pieces(tokenize_into_pieces(docs, Vocabulary.read())).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run all stages on the ``documents`` table and return each stage's output, checkpointed under ``folder``.

    Rerunning with the same folder resumes at the first incomplete stage, so use a new folder for different inputs.
    """
    docs = table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        store = VersionedStore(spark, f"{folder}/{name}")
        docs = results[name] = (
            store.read()
            if store.latest()
            else store.write_rows(stage(spark, docs, sf_dir))
        )
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed pieces, materializing each stage's output as Parquet in the shared scratch directory."""
    *_, packed_df = run_stages(spark, sf_dir, scratch_path(spark, "pipeline")).values()
    return packed_df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark, as Parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the results, or that of a run to be resumed"
    )
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    results = run_stages(spark, args.tables, args.output)
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")
    *_, packed_df = results.values()
    path = VersionedStore(spark, f"{args.output}/sequences").write(
        assemble_sequences(packed_df).write.parquet, version=0
    )
    print(f"sequences: {path}")


if __name__ == "__main__":
    main()
