import math
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinetrace.llm import queries
from kinetrace.llm.bin_genetics import BinPackingProblem
from kinetrace.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from kinetrace.llm.tokens import Vocabulary
from kinetrace.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import read_pandas_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def encode():
    return Vocabulary.read().encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(Vocabulary.read().definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_triplet_lengths(count):
    """Generate triplets of lengths that exactly fill ``count`` bins of 1000, an optimum best-fit decreasing misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(["'s", "'LL", " ", "\n", "\xa0", "\x1c", "12", "<|endoftext|>"])
        | st.text(max_size=5)
    )
)
def test_token_ids_match_reference_tokenizer(encode, ids_of, parts):
    assert encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encoder_supports_tokenizers_other_than_plain_byte_level():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert Vocabulary.read(path).encoder()("Two  Words").tolist() == expected


def test_crossover_inherits_donor_bin_and_reinserts_displaced_items():
    problem = BinPackingProblem(np.array([6, 4, 5, 3, 2]), 10)
    receiver = np.array([0, 1, 1, 0, 2])
    donor = np.array([0, 0, 1, 2, 3])
    child = problem.crossover(receiver, donor, np.random.default_rng(0))
    assert child[0] == child[1] != child[2] == child[3] == child[4]


def test_evolution_improves_on_initial_population():
    problem = BinPackingProblem(generate_triplet_lengths(60), 1000)
    rng = np.random.default_rng(1)
    population = problem.founders(6, rng)
    loads = problem.loads(problem.evolve(population, 600, rng)[0])
    assert loads.max() <= 1000
    assert (
        problem.fewest_bins
        == 60
        <= len(loads)
        < min(problem.cost(individual)[0] for individual in population)
    )


def test_sharded_packing_is_deterministic_and_assigns_each_piece_once(spark):
    lengths = [*generate_triplet_lengths(80).tolist(), *[300] * 200, 1000, 1000, 1]
    pieces_df = create_local_dataframe(
        spark, enumerate(lengths), "key int, length int"
    ).selectExpr("*", "'old' as offset")
    config = EvolutionConfig(shard_pieces=150, epochs=2, children_per_epoch=30)
    columns = ("sequence_id", "offset", "length")
    first_run, second_run = (
        collect_sorted_tuples(pack_pieces(pieces_df, 1000, config), "key", *columns)
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[-1] for row in first_run] == lengths
    sequence_lengths = brute_force.sequence_lengths([row[1:] for row in first_run])
    assert max(sequence_lengths) == 1000
    assert len(sequence_lengths) <= 1.07 * sum(lengths) / 1000


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, "a" + " a" * 62), (2, "a" + " a" * 63)],
        clashing=True,
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, Vocabulary.read(), capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    expected = []
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        token_ids = [*ids_of(text), 2]
        bounds = sorted({0, *range(len(token_ids), 0, -64)})
        expected += [
            (doc_id, piece, start, token_ids[start:end])
            for piece, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), Vocabulary.read())
        ).count()
        == 0
    )


def test_pack_documents_query_wastes_under_half_a_percent_of_capacity(
    spark, data_dir, ids_of
):
    pieces_pdf = queries.pack_documents(spark, data_dir).toPandas()
    token_ids = (
        read_pandas_table(data_dir, "documents")
        .set_index("doc_id")
        .text.map(lambda text: [*ids_of(text), 2])
    )
    assert (
        pieces_pdf.groupby("doc_id").length.sum().to_dict()
        == token_ids.map(len).to_dict()
    )
    for row in pieces_pdf.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4")
        )
    sequence_lengths = brute_force.sequence_lengths(
        pieces_pdf[["sequence_id", "offset", "length"]].values.tolist()
    )
    assert max(sequence_lengths) == 1024
    assert len(sequence_lengths) <= math.ceil(1.005 * sum(sequence_lengths) / 1024)
