"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from kinetrace.session import create_local_dataframe

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept label length start end key row spans owner checksum content whole views words lines lower found "
    "node leader digest listed_id item_id piece offset sequence_id count quality toxic votes run place n_words"
).split()


def documents(spark, rows, clashing=False):
    """Create a DataFrame from texts, which get sequential IDs, or from ``(id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = create_local_dataframe(
        spark,
        padded_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS if clashing else (), F.lit("extra"))
    ).coalesce(2)


def create_labels_df(spark, rows, label_col):
    return create_local_dataframe(spark, rows, f"doc_id bigint, {label_col} int")


def prose(seed, n_words, syllables="ba de fi go hu ka le mi no pu ra se ti vo wu"):
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text, n_edits, seed, edit_types=("replace",)):
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        position = rng.randrange(len(words))
        edit_type = rng.choice(edit_types)
        words[position : position + (edit_type != "insert")] = (
            [] if edit_type == "delete" else [f"new{seed}x{i}"]
        )
    return " ".join(words)


TYPICAL_TEXT = prose("ordinary", 80)
LONG_TEXT = prose("long", 30_000)

# Nulls in every column, empty and blank texts, a long text, a long word, non-Latin scripts, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (9005, LONG_TEXT),
    (9006, "y" * 100_000),
    (9007, "Ünï çödé 😀 日本語、   ΑΒΓ \x00 <|endoftext|> İẞ"),
    (9008, TYPICAL_TEXT),
    (9008, TYPICAL_TEXT),
    (None, prose("no id", 60)),
    (None, None),
]
