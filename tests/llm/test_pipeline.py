from __future__ import annotations

import pytest

import corpus_pipeline
from gridframe.llm.encoding import decode, load_model
from gridframe.llm.jobs import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    mutate_text,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_multiset

ITEM = generate_text(30, "item")
PASSAGE = generate_text(70, "passage")
# Pairs of (synthetic input text, expected pipeline output). An output of None means the document is dropped.
CASES = [
    (f"{generate_text(200, 0)} {PASSAGE}", f"{generate_text(200, 0)} {PASSAGE}"),
    (generate_text(40_000, 1), generate_text(40_000, 1)),
    (f"{generate_text(200, 0)} {PASSAGE}", None),
    (mutate_text(f"{generate_text(200, 0)} {PASSAGE}", 3, 0), None),
    (
        f"{generate_text(90, 2)} {PASSAGE} {generate_text(90, 3)}",
        f"{generate_text(90, 2)} {generate_text(90, 3)}",
    ),
    (PASSAGE, None),
    (f"{generate_text(90, 4)} {ITEM}", None),
    (generate_text(90, 5).replace(" ", "### "), None),
    *((text, None) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, (text, _) in enumerate(CASES)
    ]
    rows += [rows[0], (None, generate_text(90, 6))]
    make_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, ITEM), (2, None)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, input_dir):
    result = collect_by_id(
        corpus_pipeline.run(spark, input_dir).withColumn(
            "text", decode("ids", load_model())
        )
    )
    assert {n: row["text"] for n, row in result.items()} == {
        n: expected for n, (_, expected) in enumerate(CASES) if expected
    }


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, input_dir, name, step
):
    extra_columns = "row kept item removed_words ids _fields meta.url"
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"), extra_columns
    )
    result_df = step(spark, docs_df, input_dir)
    id_counts = collect_multiset(result_df, "doc_id")
    is_row_wise = name in ("quality_rules", "encoding")
    n_long, n_duplicate, n_null_id, n_null_text = (
        id_counts[(doc_id,)] for doc_id in (1, 0, None, CASES.index((None, None)))
    )
    assert (n_long, n_duplicate, n_null_id, n_null_text) == (
        1,
        1 + is_row_wise,
        is_row_wise,
        name != "quality_rules",
    )
    if name != "encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "n_chars != length(text) OR removed_words != 'extra'"
        ).isEmpty()
    assert step(spark, docs_df.limit(0), input_dir).isEmpty()
