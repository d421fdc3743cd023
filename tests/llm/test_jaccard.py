from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from gridframe.llm import frames, jobs, linking, recurrence, tiles
from gridframe.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_df,
    find_similar_pairs,
    component_labels,
    generate_text,
    shingle_set,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.stopping import losing_shuffle_output
from tests.tables import to_multiset, collect_multiset


def make_mixed_corpus() -> list[str | None]:
    """Build a shuffled corpus with several kinds of near-duplicates.

    Includes a large, loosely connected cluster, small clusters, a chain of overlapping windows,
    exact duplicates, a shared passage, a long document and edge cases.
    """
    texts = [mutate_text(generate_text(90, "large"), i % 5, i) for i in range(120)]
    texts += [
        mutate_text(generate_text(20 + 9 * cluster, cluster), n % 3, (cluster, n))
        for cluster in range(15)
        for n in range(4)
    ]
    texts += [
        " ".join(generate_text(400, "chain").split()[start : start + 100])
        for start in range(0, 150, 5)
    ]
    texts += [
        f"{generate_text(40, 'common')} {generate_text(i % 9, ('own', i))}"
        for i in range(40)
    ]
    texts += [
        generate_text(9000, "long"),
        mutate_text(generate_text(9000, "long"), 20, 0),
        "Two Words",
        "two  words",
        "É b",
        "é b",
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(1).shuffle(texts)
    return texts


def brute_force_clusters(texts, width, threshold_percent):
    shingle_sets = [shingle_set(text, width) for text in texts]
    pairs = find_similar_pairs(shingle_sets, threshold_percent)
    degrees = Counter(node for pair in pairs for node in pair)
    component_ids = component_labels(len(shingle_sets), pairs)
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_load"), [(4, 85, linking.BLOCK_LOAD), (5, 80, 4000)]
)
def test_join_matches_brute_force_for_any_block_size(
    spark, monkeypatch, width, percent, block_load
):
    monkeypatch.setattr(linking, "BLOCK_LOAD", block_load)
    texts = make_mixed_corpus()
    result_df = jaccard_join(documents(spark, texts), width, percent / 100)
    assert collect_multiset(result_df) == to_multiset(
        brute_force_clusters(texts, width, percent)
    )


def test_resolving_large_clusters_early_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_LOAD", 4000)
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    monkeypatch.setattr(recurrence, "MAX_FAN_OUT", 3)
    texts = make_mixed_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, texts), "item size count n_shingles component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_by_id(deduplicated_df)) == {
        component_id for _, _, component_id, _ in brute_force_clusters(texts, 5, 80)
    }


def test_threshold_is_inclusive_and_handles_duplicate_and_null_ids(spark):
    words = generate_text(23, 0).split()
    full_text, at_threshold, below_threshold = (
        " ".join(words[:size]) for size in (23, 20, 17)
    )
    rows = [
        (2**62, full_text),
        (-5, at_threshold),
        (-5, at_threshold),
        (7, below_threshold),
        (7, None),
        (None, full_text),
    ]
    result_df = jaccard_join(
        make_df(spark, "doc_id bigint, text string", rows), 4, 0.85
    )
    assert collect_multiset(result_df) == to_multiset(
        [(2**62, 20, -5, 1), (-5, 17, -5, 1), (7, 14, 7, 0)]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


def test_filters_prune_candidates_and_each_pair_is_verified_once(monkeypatch):
    rng = random.Random(2)
    sets = [sorted(rng.sample(range(40), rng.randint(12, 30))) for _ in range(150)]
    prefixes = [
        tokens[: len(tokens) - -(-6 * len(tokens) // 10) + 1] for tokens in sets
    ]
    base_row = {"copies": 1, "tile": 0, "resident": True, "probes": True}
    tile_rows = [
        base_row
        | {"item": n, "size": len(sets[n]), "tokens": sets[n], "keys": prefixes[n]}
        for n in range(len(sets))
    ]
    verified_pairs = []
    original_overlaps = tiles.TileIndex.overlaps

    def spy_overlaps(index, row, candidates):
        verified_pairs.extend(frozenset((row, candidate)) for candidate in candidates)
        return original_overlaps(index, row, candidates)

    monkeypatch.setattr(tiles.TileIndex, "overlaps", spy_overlaps)
    expected = Counter(
        node for pair in find_similar_pairs(list(map(set, sets)), 60) for node in pair
    )
    verification_counts = {}
    for use_filters in (False, True):
        verified_pairs.clear()
        result = next(
            tiles.compare_tiles(
                iter([pa.RecordBatch.from_pylist(tile_rows)]),
                Fraction(3, 5),
                use_filters,
            )
        )
        assert dict(zip(result["item"], result["links"])) == expected
        assert len(verified_pairs) == len(set(verified_pairs))
        verification_counts[use_filters] = len(verified_pairs)
    assert verification_counts[True] < verification_counts[False] / 2


def test_job_matches_reference_sql_after_shuffle_output_loss(spark, medium_dir):
    with losing_shuffle_output(spark):
        assert_same_rows(
            jobs.similar_documents(spark, medium_dir),
            run_reference_sql("similar_documents", medium_dir),
        )
