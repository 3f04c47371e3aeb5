import random

import numpy as np
import pyarrow as pa
import pytest

from kinetrace.llm import queries
from kinetrace.llm.chosen_path import ChosenPathConfig
from kinetrace.llm.circles import BlockSize
from kinetrace.llm.components import connected_components
from kinetrace.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from kinetrace.llm.shingles import minhash, shingle_sets
from kinetrace.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    apply_random_edits,
)
from tests.support import read_pandas_table, collect_sorted_tuples


def generate_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def assert_matches_brute_force(spark, texts, **options):
    actual = cluster_near_duplicates(documents(spark, texts), **options).collect()
    assert sorted(map(tuple, actual)) == brute_force.near_duplicate_clusters(
        dict(enumerate(texts))
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        generate_numbered_words(pair, start, start + 74)
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = minhash(
        *shingle_sets(pa.array(texts), 5), ChosenPathConfig().multipliers()
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 128), rel=0.15)


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.8).n_trees(0.75)
        == 1
        < ChosenPathConfig(recall=0.99).n_trees(0.75)
        < ChosenPathConfig().n_trees(0.75)
    )


def test_clusters_threshold_pairs_transitive_chains_and_short_texts(spark):
    at_threshold = [
        generate_numbered_words(f"a{pair}", start, start + 39)
        for pair in range(200)
        for start in (0, 5)
    ]
    below_threshold = [
        generate_numbered_words(f"b{pair}", start, start + 38)
        for pair in range(50)
        for start in (0, 5)
    ]
    chain = [
        generate_numbered_words("c", start, start + 60)
        for start in random.Random(0).sample(range(0, 150, 6), 25)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        "",
        None,
        " ",
        "a a a a a",
        "a " * 90,
        "a a a a",
    ]
    assert_matches_brute_force(
        spark, [*at_threshold, *below_threshold, *chain, *short_texts]
    )


def test_groups_exceeding_leaf_or_block_size_match_brute_force(spark):
    original = prose(1, 200)
    boilerplate = prose(2, 40)
    variants = [apply_random_edits(original, seed % 11, seed) for seed in range(160)]
    derived_variants = [
        apply_random_edits(variant, 2, -seed)
        for seed, variant in enumerate(variants[5::4])
    ]
    with_boilerplate = [
        f"{boilerplate} {prose(seed, 40 + seed % 3)}" for seed in range(100, 220)
    ]
    texts = [
        *variants,
        *derived_variants,
        *with_boilerplate,
        *(text + " more" for text in with_boilerplate[:9]),
    ]
    assert_matches_brute_force(
        spark, texts, forest=ChosenPathConfig(leaf_docs=8), block=BlockSize(docs=12)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, apply_random_edits(LONG_TEXT, 50, 1)),
            (9004, "a longer text"),
        ],
        clashing=True,
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    rows = collect_sorted_tuples(deduplicated_docs, "doc_id", "text")
    assert [doc_id for doc_id, _ in rows] == [
        None,
        None,
        1,
        9001,
        9002,
        9003,
        9004,
        9006,
        9007,
        9008,
    ]
    assert (9004, "a longer text") in rows


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = brute_force.smallest_in_reach(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted_tuples(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = brute_force.near_duplicate_clusters(
        read_pandas_table(data_dir, "documents").set_index("doc_id").text
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, data_dir).collect()))
        == expected
    )
