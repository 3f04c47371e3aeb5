"""Licences named or quoted in documents, recognized sentence by sentence.

After German, Manabe and Inoue (2010), "A Sentence-Matching Method for Automatic License Identification". A text
is split into sentences, the legal ones are normalised and replaced by the identifiers of ``license_rules``, and
the ordered rules are matched against that sequence. So wrapping, comment marks, case and spelling don't matter,
while a clause that is missing, added or out of order does. A sentence that lists several licences gives them all,
also where it offers a choice, so the category errs on the demanding side. It is one scan, all in built-in expressions.

Unusual input: a null or empty text has no licence. A long text is read whole. Every row is scanned on its own,
with or without an id. An empty table gives an empty result. Other columns are ignored.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.documents import select_id_and_text, with_precomputed_columns
from kinetrace.llm.license_rules import (
    CATEGORIES,
    NORMALIZATION_RULES,
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A full stop before white space, unless it ends an abbreviation; or a line without a letter or digit.
_SENTENCE_END = r"[.!?](?<!\b(?i:v|ver|inc|ltd|corp|co)\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_NON_WORD_CHARS = r"[^\p{L}\p{N}.]++|(?<!\d)\.|\.(?!\d)"


def _contains_legal_term(lower_text: Column, terms: Sequence[str]) -> Column:
    return reduce(or_, (lower_text.contains(term) for term in terms))


def _normalize_sentence(sentence: Column) -> Column:
    words = F.regexp_replace(
        F.replace(sentence, F.lit("©"), F.lit(" copyright ")), _NON_WORD_CHARS, " "
    )
    words = F.trim(F.regexp_replace(words, " {2,}", " "))
    return reduce(
        lambda text, equivalent: F.regexp_replace(text, *equivalent),
        NORMALIZATION_RULES,
        words,
    )


def _match_sentence_ids(sentence: Column, known: Mapping[str, str]) -> Column:
    """The known sentences in this one, in order; there are several where a full stop was left out."""
    places = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in known.items()
    ]
    return F.sort_array(F.filter(F.array(*places), lambda found: found["place"] > 0))[
        "name"
    ]


def _sequence_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """The licence and category of each rule that finds its sentences among those that earlier rules have left."""

    def apply(state: Column, rule: Column) -> Column:
        matches = F.regexp_like(state["left"], rule["pattern"]) & (
            ~rule["fallback"] | (F.size(state["found"]) == 0)
        )
        left = F.regexp_replace(state["left"], rule["pattern"], F.lit("<>"))
        found = F.array_append(state["found"], rule["verdict"])
        return F.when(
            matches, F.struct(left.alias("left"), found.alias("found"))
        ).otherwise(state)

    table = [
        F.struct(
            F.lit(_sequence_pattern(rule)).alias("pattern"),
            F.lit(rule.fallback).alias("fallback"),
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
            ).alias("verdict"),
        )
        for rule in rules
    ]
    nothing = F.array().cast("array<struct<license: string, category: string>>")
    start = F.struct(
        F.format_string("<%s>", F.array_join(identifiers, "><")).alias("left"),
        nothing.alias("found"),
    )
    return F.when(
        F.size(identifiers) > 0, F.aggregate(F.array(*table), start, apply)["found"]
    ).otherwise(nothing)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Per row: ``doc_id``, its ``licenses`` in rule order, their most demanding ``category``, and ``sentence_ids``.

    Without a licence, the category is ``unknown`` if a known sentence fits no rule, and otherwise ``none``.
    """
    rows = with_precomputed_columns(select_id_and_text(docs), lower=F.lower("text"))
    all_sentences = F.when(
        _contains_legal_term(F.col("lower"), legal_terms),
        F.split("lower", _SENTENCE_END),
    ).otherwise(F.array())
    legal = F.transform(
        F.filter(
            all_sentences, lambda sentence: _contains_legal_term(sentence, legal_terms)
        ),
        _normalize_sentence,
    )
    named = F.transform(
        legal, lambda sentence: _match_sentence_ids(sentence, sentences)
    )
    filled = F.transform(
        named,
        lambda names: F.when(F.size(names) > 0, names).otherwise(
            F.array(F.lit(UNKNOWN))
        ),
    )
    rows = with_precomputed_columns(rows, sentence_ids=F.flatten(filled))
    rows = with_precomputed_columns(
        rows, found=_match_rules(F.col("sentence_ids"), rules)
    )

    category = F.get(F.array_intersect(F.lit(list(CATEGORIES)), "found.category"), 0)
    unexplained = F.when(
        F.size(F.array_remove("sentence_ids", UNKNOWN)) > 0, UNKNOWN
    ).otherwise("none")
    licenses = F.array_distinct("found.license").alias("licenses")
    return rows.select(
        "doc_id",
        licenses,
        F.coalesce(category, unexplained).alias("category"),
        "sentence_ids",
    )
