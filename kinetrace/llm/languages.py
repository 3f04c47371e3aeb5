"""Word-level language identification, including for code-switched text, aggregated to a label per document.

Training needs only document-level labels. Word runs are sampled from throughout the documents and concatenated
into code-switched sequences, from which ``word_tagger`` learns both word features and language transition rates.
The model has a fixed size per language, so it is shipped in the task closure and tagging needs no shuffle.

Edge cases: null texts and texts without letters are ``UNDETERMINED`` with score 0, as are all texts if the training
set was empty. Rows with a null language are excluded from training. Long texts are tagged as a single sequence.
Ties go to the language that sorts first. Rows are tagged independently, with or without an id. Empty input
produces an empty result. Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetrace.functions.draws import random_bits, uniform
from kinetrace.llm.arrays import is_run_start, offsets_to_group_ids
from kinetrace.llm.batches import Columns, map_texts
from kinetrace.llm.documents import select_id_and_text
from kinetrace.llm.word_tagger import WordTagger, train_tagger
from kinetrace.llm.words import Words, tokenize_alphanumeric

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Matches up to eight words. Word length is capped to bound the training sample for texts without spaces.
_RUN = r"\p{L}\S{0,40}+(?:\s{1,8}+\S{1,40}+){0,7}"
# Tagging memory scales with words times languages, so the slice size shrinks as the language count grows.
_SLICE_BYTES_TIMES_LANGUAGES = 16 << 20


@dataclass(frozen=True)
class LanguageTrainingConfig:
    docs_per_language: int = 2000
    """Approximate number of labelled documents to sample per language, by a hash of id and text."""
    runs_per_language: int = 10_000
    """Maximum number of word runs to train on per language, sampled from throughout those documents."""
    epochs: int = 2
    rate: float = 0.05
    switch_share: float = 0.3
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    tagger: WordTagger

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (that language's expected fraction of words) and ``spans`` per row.

        A span is a maximal run of words with the same most likely ``lang``; ``start`` and ``end`` are UTF-8 byte offsets.
        """
        schema = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
        slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(4, len(self.languages))
        return map_texts(
            select_id_and_text(docs), self._identify_texts, schema, slice_bytes
        )

    def _identify_texts(self, texts: pa.Array) -> Columns:
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        words = tokenize_alphanumeric(
            texts.take(pa.array(np.arange(len(texts)), mask=~has_letter))
        )
        marginals = self.tagger.marginals(words)
        text_indices = offsets_to_group_ids(words.bounds)
        expected_counts = np.array(
            [
                np.bincount(text_indices, lang_probs, len(texts))
                for lang_probs in marginals.T
            ]
        )
        lang_fractions = expected_counts / np.maximum(1, words.counts)
        names = pa.array([*self.languages, UNDETERMINED])
        is_determined = has_letter & bool(self.languages)
        return {
            "lang_pred": names.take(
                np.where(
                    is_determined, lang_fractions.argmax(axis=0), len(self.languages)
                )
            ),
            "score": np.minimum(lang_fractions.max(axis=0), 1.0) * is_determined,
            "spans": _build_language_spans(
                words, text_indices, marginals.argmax(axis=1), names
            ),
        }


def _build_language_spans(
    words: Words, text_indices: np.ndarray, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    is_span_start = is_run_start(labels) | is_run_start(text_indices)
    first_word = np.flatnonzero(is_span_start)
    last_word = np.flatnonzero(np.roll(is_span_start, -1))
    text_start = words.text_start[text_indices[first_word]]
    fields = [
        words.start[first_word] - text_start,
        words.start[last_word] + words.length[last_word] - text_start,
        names.take(labels[first_word]),
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(first_word, words.bounds),
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
    )


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns of a bounded sample of ``docs``."""
    runs = (
        _sample_word_runs(docs, config)
        .toArrow()
        .sort_by([("lang", "ascending"), ("run", "ascending")])
    )
    labels = runs["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    tagger = train_tagger(
        tokenize_alphanumeric(runs["run"].combine_chunks()),
        labels.indices.to_numpy(),
        max(1, len(languages)),
        epochs=config.epochs,
        rate=config.rate,
        switch_share=config.switch_share,
        seed=config.seed,
    )
    return LanguageModel(languages, tagger)


def _sample_word_runs(docs: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    labelled_docs = docs.selectExpr(
        "doc_id", "string(text) as text", "string(lang) as lang"
    ).filter("lang is not null")
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    n_docs_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string, bigint>")
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(random_bits(config.seed, "run"), "run")
    )
    return (
        labelled_docs.filter(
            uniform(config.seed, "doc_id", "text") * n_docs_by_lang[F.col("lang")]
            < config.docs_per_language
        )
        .select(
            "lang", F.explode(F.regexp_extract_all("text", F.lit(_RUN), 0)).alias("run")
        )
        .distinct()
        .withColumn("place", sample_rank)
        .filter(F.col("place") <= config.runs_per_language)
    )
