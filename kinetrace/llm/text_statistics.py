"""Per-document text statistics, computed with built-in Spark expressions and no shuffle.

Words are delimited by ASCII whitespace. A null text has no words, and all its counts are 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.documents import select_id_and_text

REPEAT_WORDS = 5
_NOT_SPACE = r"[^\x20\x09-\x0D]"

# Each statistic counts the matches of its pattern in text normalized to have a space on both sides of every word.
_WORD_PATTERNS = {
    "n_letterless_words": r" [^a-z \p{L}]++(?= )",
    "n_noisy_words": r" (?<=[!#$%&*+<=>@^_|~] )",
}
# These patterns only need to scan the text that remains after removing spaces and the letters a-z.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": r"!",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
    "n_stops": r"[.?。।]",
}


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of ``REPEAT_WORDS`` words."""
    n_windows = F.greatest(F.size(words) - (REPEAT_WORDS - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WORDS))
    )
    return F.transform(windows, lambda window: F.xxhash64(window))


def _sort_by_hash(windows: Column) -> Column:
    """Return (hash, position) structs sorted by hash. Skip the sort and return null if all hashes are distinct."""
    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("place"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    )


def _repeated_positions(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            F.get(by_hash, i - 1)["hash"], F.get(by_hash, i + 1)["hash"]
        )

    return F.sort_array(F.filter(by_hash, is_duplicate)["place"])


def _count_covered_words(positions: Column) -> Column:
    word_counts = F.transform(
        positions,
        lambda pos, i: F.least(F.get(positions, i + 1) - pos, F.lit(REPEAT_WORDS)),
    )
    return F.coalesce(_array_sum(word_counts), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts over the full text of each row.

    ``n_words``; ``word_chars``, the code points in words; ``n_dup_lines``, the non-blank lines that duplicate an
    earlier line; ``n_repeat_words``, the words covered by repeated five-word windows, including the first
    occurrence; ``n_distinct_words``; and the match counts for ``_WORD_PATTERNS`` and ``_CHARACTER_PATTERNS``.
    """
    text = F.coalesce("text", F.lit(""))
    # Each of these columns is used more than once, which keeps Spark from inlining it into a lambda.
    tokenized = (
        select_id_and_text(docs)
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
        )
        .withColumn(
            "spaced",
            F.concat(
                F.lit(" "), F.regexp_replace(text, r"[\x09-\x0D]", " "), F.lit(" ")
            ),
        )
        .withColumn("marks", F.regexp_replace("spaced", "[a-z ]++", ""))
        .withColumn("words", F.array_remove(F.split("spaced", " "), ""))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("windows", _window_hashes(F.col("hashes")))
        .withColumn("by_hash", _sort_by_hash(F.col("windows")))
        .withColumn("places", _repeated_positions(F.col("by_hash")))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("places")),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        **{
            name: F.regexp_count("spaced", F.lit(pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
        **{
            name: F.regexp_count("marks", F.lit(pattern))
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
    }
    return tokenized.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
