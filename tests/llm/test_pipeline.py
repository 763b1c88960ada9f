"""Tests that each pipeline stage removes only the content it targets. The corpus is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_text, make_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
SHARED_PASSAGE = generate_text(500, 30)
CLEAN_DOCS = {n: generate_text(n, 80 + 20 * n) for n in range(40)}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(n + 100, 60 + 40 * n).replace(" ", "$$$ ") for n in range(12)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: generate_text(201, 6000),
    202: f"{generate_text(201, 6000)} End.",
    203: f"{generate_text(203, 88)} {SHARED_PASSAGE}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {**CLEAN_DOCS, **LOW_QUALITY_DOCS, **DUPLICATE_DOCS, 204: SHARED_PASSAGE}
    tables = {
        "documents": (
            [
                (n, text, None, f"source{n % 3}", len(text), "own")
                for n, text in texts.items()
            ],
            DOCS_SCHEMA,
        ),
        "labels": (
            [(n, int(n not in LOW_QUALITY_DOCS)) for n in texts if n % 4 != 1],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, SHARED_PASSAGE)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir):
    pieces_df = corpus_pipeline.run(spark, data_dir)
    work_dir = pieces_df.inputFiles()[0].rsplit("/", 2)[0]
    before_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_DOCS), {1}, {202}, {204}]
    ):
        after_df = spark.read.parquet(f"{work_dir}/{name}")
        assert (
            after_df.dtypes == before_df.dtypes
            and collect_by_id(before_df).keys() - collect_by_id(after_df).keys()
            == removed_ids
        )
        before_df = after_df
    final_docs = collect_by_id(before_df)
    assert final_docs[203].text == f"{generate_text(203, 88)} ." and all(
        final_docs[n].text == CLEAN_DOCS[n] for n in CLEAN_DOCS if n != 1
    )
    assert all(
        row.n_chars == len(row.text) and row.score == "own"
        for row in final_docs.values()
    )
    assert collect_by_id(pieces_df).keys() == final_docs.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_inputs(spark, data_dir, name, stage):
    clean_row = (1, generate_text(7, 20_000), None, None, None, "own")
    docs_df = make_df(
        spark,
        [clean_row, clean_row, (None,) * 6, (2, "", "en", "a", 0, "own")],
        DOCS_SCHEMA,
    )
    rows = stage(spark, docs_df, data_dir).collect()
    ids = [row.doc_id for row in rows]
    if name == "packing":
        assert set(ids) == {1, 2, None} and [
            row.length for row in rows if row.doc_id != 1
        ] == [1, 1]
    else:
        assert ids.count(1) == (1 if name.endswith("dedup") else 2)
        allowed_null_and_empty_counts = {
            "quality": [(0, 0), (1, 1)],
            "exact_dedup": [(0, 1)],
        }.get(name, [(1, 1)])
        assert (ids.count(None), ids.count(2)) in allowed_null_and_empty_counts
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
