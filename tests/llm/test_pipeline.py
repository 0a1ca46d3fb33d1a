"""Test the corpus pipeline with synthetic documents that target each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotesieve.llm.corpus import SCHEMAS
from quotesieve.session import stage_as_parquet
from tests.llm.corpora import generate_text, with_conflicting_columns, split_words
from tests.support.tables import arrow_table, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = generate_text("question", 12)
    one_line = generate_text("one line", 300, words_per_line=300)
    texts = [(n, generate_text(n, 60 + n)) for n in range(60)] + [
        (60, generate_text("long", 40_000)),
        (None, generate_text("no id", 70)),
    ]
    texts += [
        (100 + n, " | ".join(split_words(generate_text(100 + n, 60)))) for n in range(6)
    ]
    texts += [(106, None), (107, ""), (108, "too short")]
    texts += [
        (200, generate_text(5, 65)),
        (201, generate_text("own", 60) + "\n" + generate_text(6, 36)),
    ]
    texts += [
        (202, generate_text(7, 60) + "\n" + generate_text("an edited last line", 7))
    ]
    texts += [
        (300, one_line),
        (301, f"{one_line} more"),
        (302, generate_text("twice", 70)),
        (302, generate_text("twice", 70)),
    ]
    texts += [(400, f"{generate_text('leak', 70)} {question}")]
    labels = [(n, 1, 0) for n in range(40)] + [(n, 0, 0) for n in (100, 101, 102)]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        "kept",
        "kept_text",
        "contaminated",
    )

    expected_ids = [doc_id for doc_id, _ in texts]
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 109), [200, 202], [301, 302], [400]]
    ):
        docs = stage_as_parquet(stage(spark, docs, data_dir))
        output_rows = collect_rows(docs)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert sorted((row["doc_id"] for row in output_rows), key=str) == sorted(
            expected_ids, key=str
        )
        assert docs.dtypes == expected_dtypes
        assert all(
            row["n_chars"] == len(row["text"]) and row["kept"] == row["row"] == "mine"
            for row in output_rows
        )
    assert {
        row["doc_id"]: row["text"]
        for row in output_rows
        if row["text"] != dict(texts)[row["doc_id"]]
    } == {201: generate_text("own", 60)}
    assert {
        row["doc_id"]
        for row in collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    } == set(expected_ids)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, stage):
    docs = create_df(
        spark, SCHEMAS["documents"], [(1, None), (2, ""), (3, ""), (None, None)]
    )
    assert (
        len(
            collect_rows(
                stage(
                    spark, docs, write_tables(tmp_path, benchmark=[(1, "a question")])
                )
            )
        )
        == 4
    )


def test_decontamination_and_packing_handle_duplicate_rows_consistently(
    spark, tmp_path
):
    question = generate_text("question", 12)
    docs = create_df(
        spark,
        SCHEMAS["documents"],
        [(1, "clean"), (2, f"{generate_text('long', 50_000)} {question}")] * 2,
    )
    clean_df = corpus_pipeline.drop_contaminated(
        spark, docs, data_dir := write_tables(tmp_path, benchmark=[(1, question)])
    )
    assert [
        row["doc_id"]
        for row in collect_rows(
            corpus_pipeline.pack_sequences(spark, clean_df, data_dir)
        )
    ] == [1, 1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
