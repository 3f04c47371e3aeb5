"""Queries that run each corpus operator with its default settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.llm.co_training import classify_quality
from kinetrace.llm.decontamination import find_leaks, flag_contaminated
from kinetrace.llm.labelled_pages import generate_labelled_pages
from kinetrace.llm.languages import fit_language_model
from kinetrace.llm.licenses import scan_licenses
from kinetrace.llm.main_text import fit_block_tree
from kinetrace.llm.near_duplicates import cluster_near_duplicates
from kinetrace.llm.packing import pack_pieces, tokenize_into_pieces
from kinetrace.llm.quality_rules import score_by_rules
from kinetrace.llm.repeats import find_repeats
from kinetrace.llm.tokens import Vocabulary
from kinetrace.llm.toxicity import fit_toxicity_model
from kinetrace.queries.tables import table


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning each piece's placement and token checksum."""
    pieces = tokenize_into_pieces(
        table(spark, data_dir, "documents"), Vocabulary.read()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses as one SPDX expression, with their category and the matching sentence ids."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.when(F.size("licenses") > 0, F.array_join("licenses", " AND "))
        .otherwise("NONE")
        .alias("license"),
        "category",
        F.array_join("sentence_ids", " ").alias("sentence_ids"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = fit_block_tree(generate_labelled_pages(spark)).extract(
        table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality from its content, its metadata and both combined."""
    return classify_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of the documents are held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    scores = fit_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest matching item."""
    docs = table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, table(spark, data_dir, "benchmark"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter.

    Documents with fewer than 10 words or more than 20% repeated words fail regardless of their score.
    """
    scored, _ = score_by_rules(table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's main language and count language switches. A quarter of the documents are held out."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    n_switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"))
