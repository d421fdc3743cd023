from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from gridframe.llm import lines
from gridframe.llm.jobs import documents_without_common_lines
from gridframe.llm.lines import remove_common_lines
from tests.comparison import assert_same_rows
from tests.execution import executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.tables import to_multiset, collect_multiset

FOOTER = "This made-up footer has forty characters"


def reference_line_dedup(texts):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in enumerate(lines_by_doc):
        for line in doc_lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, doc_lines in enumerate(lines_by_doc):
        dropped = [
            n
            for n, line in enumerate(doc_lines)
            if canonical_doc_ids.get(normalize(line), doc_id) != doc_id
        ]
        text = texts[doc_id] and "\n".join(
            line for n, line in enumerate(doc_lines) if n not in dropped
        )
        yield doc_id, {
            "doc_id": doc_id,
            "text": text,
            "n_lines": len(doc_lines),
            "dropped_lines": dropped,
        }


@pytest.mark.parametrize(
    "hot_lines", [1, 30, lines.HOT_LINES], ids=["none-hot", "some-hot", "all-hot"]
)
def test_line_dedup_matches_reference_implementation(spark, monkeypatch, hot_lines):
    monkeypatch.setattr(lines, "HOT_LINES", hot_lines)
    rng = random.Random(1)
    frequent_lines = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\r",
        f"\u00a0{FOOTER}",
        FOOTER[1:],
        f" {FOOTER[1:]}",
        "",
        "😀" * 39,
    ]
    rare_lines = [
        f"{prefix}{FOOTER} {n}"
        for n in range(12)
        for prefix in ("É", "é", "éA", "éa", "\x1c")
    ]
    texts = [
        "\n".join(rng.choices(frequent_lines * 6 + rare_lines, k=rng.randint(1, 9)))
        for _ in range(90)
    ] + EDGE_CASE_TEXTS
    assert collect_by_id(remove_common_lines(documents(spark, texts))) == dict(
        reference_line_dedup(texts)
    )


def test_counts_distinct_doc_ids_and_removes_lines_per_row(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (1, f"a\n{FOOTER}\n{FOOTER}\n"),
        (None, FOOTER),
        (2, f"{FOOTER}\n{FOOTER}"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    assert collect_multiset(
        remove_common_lines(docs_df, min_documents=3), "doc_id", "text"
    ) == to_multiset(rows)
    cleaned_df = remove_common_lines(docs_df, min_documents=2)
    assert collect_multiset(cleaned_df, "doc_id", "text") == to_multiset(
        [(1, ""), (1, ""), (1, "a\n"), *rows[3:]]
    )


def test_preserves_line_order_in_large_document(spark):
    numbers = [str(n) for n in range(100_000)]
    result = collect_by_id(
        remove_common_lines(
            documents(spark, [f"\n{FOOTER}\n".join(numbers), *[FOOTER] * 4])
        )
    )
    assert result[0]["text"] == "\n".join(numbers) and result[4]["text"] == FOOTER


def test_preserves_extra_columns_avoids_python_udfs_and_handles_empty_input(spark):
    extra_columns = "_cut _LINES line position version meta.url"
    docs_df = with_conflicting_columns(
        documents(spark, [FOOTER] * 5), f"{extra_columns} n_lines"
    )
    cleaned_df = remove_common_lines(docs_df)
    expected_fields = {"doc_id": 0, "text": "", "n_lines": 1, "dropped_lines": [0]}
    assert (
        collect_by_id(cleaned_df)[0]
        == dict.fromkeys(extra_columns.split(), "extra") | expected_fields
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(cleaned_df))
    assert remove_common_lines(docs_df.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = documents_without_common_lines(spark, medium_dir)
    assert_same_rows(
        result_df, run_reference_sql("documents_without_common_lines", medium_dir)
    )
    assert not result_df.where("n_dropped > 0").isEmpty()
