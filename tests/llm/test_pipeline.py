import pytest

import corpus_pipeline
from kinetrace.session import create_local_dataframe
from kinetrace.sources.versions import VersionedStore
from kinetrace.storage import materialize_to_parquet
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_labels_df,
    prose,
    apply_random_edits,
)

ITEM = prose("item", 30)
PASSAGE = prose("passage", 60)


@pytest.fixture
def folder(spark, tmp_path):
    """Return a directory with labels and benchmark tables. IDs 100 to 119 denote low-quality documents."""
    labels = [
        *((n, 1) for n in range(10, 40)),
        *((n, 0) for n in range(100, 112)),
        (9001, 1),
        (9002, 1),
    ]
    create_labels_df(spark, labels, "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {doc_id: prose(doc_id, 150) for doc_id in range(50)}
    texts |= {
        1: texts[0],
        2: apply_random_edits(texts[0], 2, 0),
        5: f"{texts[5]} {apply_random_edits(ITEM, 2, 0)}",
    }
    texts |= {3: f"{texts[3]}A{PASSAGE}", 4: f"{texts[4]}B{PASSAGE}"}
    low_quality_texts = {
        doc_id: prose(doc_id, 90).upper().replace(" ", "$$$ ")
        for doc_id in range(100, 120)
    }
    docs_df = documents(
        spark,
        [*texts.items(), *low_quality_texts.items(), *EDGE_CASE_ROWS],
        clashing=True,
    )

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        stage_outputs.append(docs_df.toPandas())
    filtered_pdf, deduplicated_pdf, trimmed_pdf, decontaminated_pdf, packed_pdf = (
        pdf.query("doc_id < 9000").set_index("doc_id") for pdf in stage_outputs
    )
    assert set(filtered_pdf.index) == set(texts)
    assert set(deduplicated_pdf.index) == set(trimmed_pdf.index) == set(texts) - {1, 2}
    assert trimmed_pdf.text.to_dict() == {
        doc_id: texts[doc_id].removesuffix(PASSAGE) for doc_id in trimmed_pdf.index
    }
    assert trimmed_pdf.n_chars.tolist() == trimmed_pdf.text.str.len().tolist()
    assert (
        set(decontaminated_pdf.index) == set(packed_pdf.index) == set(texts) - {1, 2, 5}
    )
    assert (
        max(
            brute_force.sequence_lengths(
                stage_outputs[-1][["sequence_id", "offset", "length"]].values.tolist()
            )
        )
        == 1024
    )


def test_job_resumes_from_failed_stage(spark, folder, monkeypatch):
    def fail_while_writing(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('stopped')) as text")

    documents(spark, [prose(seed, 150) for seed in range(9)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    first_stage, last_stage = corpus_pipeline.STAGES[-2:]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], fail_while_writing)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([folder, f"{folder}/out"])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], fail_while_writing), last_stage]
    )
    for _ in range(2):
        corpus_pipeline.main([folder, f"{folder}/out"])
    sequences = VersionedStore(spark, f"{folder}/out/sequences").read().collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(9))


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
