from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gridframe import specifications
from gridframe.sources import snapshots
from gridframe.streaming import merged
from gridframe.streaming.files import loaded, stream_matrix_files
from gridframe.streaming.readings import stream_hourly_ingest, stream_market_demand
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.execution import shuffles_of_writes
from tests.tables import (
    NAN,
    at,
    to_multiset,
    hourly_range,
    link,
    make_reading,
    collect_multiset,
)


def test_late_readings_are_merged_without_rewriting_what_is_stored(
    spark, folder, output_dir
):
    first = [
        make_reading("2009-01-31 23:00", 5, reading_id=20),
        make_reading("1995-06-01", 1),
        make_reading(None, 1),
    ]
    folder.add("hourly_series", first)
    files = set(stream_hourly_ingest(spark, folder.path, output_dir).inputFiles())
    late = make_reading(
        "2009-02-01 01:00",
        7,
        reading_id=10,
        utc_offset_min=120,
        received_at=at("2026-01-01"),
    )
    folder.add("hourly_series", [late, make_reading("2009-01-01", NAN)])
    table = stream_hourly_ingest(spark, folder.path, output_dir)
    assert collect_multiset(
        table.filter("year(ts) = 2009"),
        "ts",
        "reading_id",
        "amount",
        "deliveries",
        "last_received",
    ) == to_multiset([(at("2009-01-31 23:00"), 10, 7, 2, at("2026-01-01"))])
    assert table.count() == 2 and files < set(table.inputFiles())
    batches = snapshots.iter_snapshots(spark, output_dir, "hourly_readings")
    assert sum(batch.read("quarantine").count() for batch in batches) == 2


def test_many_batches_leave_few_parts(spark, folder, output_dir):
    for number in range(10):
        folder.add(
            "hourly_series",
            [make_reading("2009-01-01", number, reading_id=(number + 4) % 10)],
        )
    table = stream_hourly_ingest(spark, folder.path, output_dir, batch_bytes=1)
    assert collect_multiset(table, "reading_id", "amount", "deliveries") == to_multiset(
        [(0, 6, 10)]
    )
    assert sorted(
        snapshots.require_latest_snapshot(spark, output_dir, "hourly_readings")
        .facts["hours"]
        .values()
    ) == [0, 2]


def test_a_late_reading_can_lower_a_peak(spark, folder, output_dir):
    folder.add(
        "crosswalk",
        [link("A", "M", population=1), link("B", "M", population=0.5), link("C", "M")],
    )
    day = [
        make_reading("2009-01-01 08:00", 100, zone, reading_id=50 + n)
        for n, zone in enumerate("ABC")
    ]
    folder.add(
        "hourly_series",
        [*day, make_reading("2009-01-01 09:00", 70), make_reading("2009-01-02", 1)],
    )
    assert (150,) in collect_multiset(
        stream_market_demand(spark, folder.path, output_dir), "peak_mw"
    )
    folder.add("hourly_series", [make_reading("2009-01-01 08:00", 10, reading_id=1)])
    folder.add("hourly_series", [make_reading("2009-01-01 08:00", 1, dataset="vre")])
    assert collect_multiset(
        stream_market_demand(spark, folder.path, output_dir)
    ) == to_multiset(
        [("M", date(2009, 1, 1), 130, 70, 2), ("M", date(2009, 1, 2), 1, 1, 1)]
    )


def test_the_size_of_a_batch_does_not_depend_on_the_backlog(spark, folder, output_dir):
    for number in range(8):
        folder.add("hourly_series", [make_reading(None, number)])
    file_size = max(
        path.stat().st_size
        for path in (folder.root / "hourly_series.parquet").iterdir()
    )
    stream_hourly_ingest(spark, folder.path, output_dir, batch_bytes=2 * file_size)
    batches = snapshots.iter_snapshots(spark, output_dir, "hourly_readings")
    assert [batch.read("quarantine").count() for batch in batches] == [2] * 4


def test_a_batch_of_many_zones_reads_only_the_stored_rows_near_its_own(
    spark, folder, output_dir, monkeypatch
):
    monkeypatch.setattr(merged, "ROWS_PER_FILE", 10)
    zones = [f"Z{number:02d}" for number in range(30)]
    days = hourly_range("2009-01-01", 24 * 20)[::24]
    folder.add(
        "crosswalk",
        [
            link(zone, f"M{number // 2:02d}", population=1)
            for number, zone in enumerate(zones)
        ],
    )
    folder.add(
        "hourly_series", [make_reading(day, 1, zone) for zone in zones for day in days]
    )
    stream_market_demand(spark, folder.path, output_dir)
    rows_read, near = [], merged.MergedTable.near

    def recording(*arguments):
        rows_read.extend(
            (row.region_code, row.ts) for row in near(*arguments).collect()
        )
        return near(*arguments)

    monkeypatch.setattr(merged.MergedTable, "near", recording)
    folder.add(
        "hourly_series",
        [make_reading("2009-01-03 01:00", 5, zone) for zone in zones[:20:2]],
    )
    found = stream_market_demand(spark, folder.path, output_dir)
    assert collect_multiset(found, "energy_mwh") == {(7,): 10, (2,): 15 * 20 - 10}
    assert sorted(rows_read) == [
        (zone, day) for zone in zones[:20] for day in days[:10]
    ]


def test_a_plain_folder_is_watched_and_unpublished_batches_stay_hidden(
    spark, tmp_path, output_dir, monkeypatch
):
    root = tmp_path / "raw files"
    (root / "matrix").mkdir(parents=True)
    assert stream_matrix_files(spark, str(root), output_dir).isEmpty()
    (root / "matrix" / "a 1.csv").write_text(",A\n2009-01-01 00:00:00,1.5\n")
    (root / "matrix" / "notes.txt").write_text("not a matrix")
    stream_matrix_files(spark, str(root), output_dir)
    (root / "matrix" / "b.csv").write_text(",A\n2009-01-01 00:00:00,2\nnoon,3\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(snapshots, "_publish")
        stream_matrix_files(spark, str(root), output_dir)
    report = collect_multiset(
        stream_matrix_files(spark, str(root), output_dir),
        "file_path",
        "lines_loaded",
        "lines_rejected",
    )
    assert report == to_multiset([("matrix/a 1.csv", 1, 0), ("matrix/b.csv", 1, 1)])
    assert collect_multiset(
        loaded(spark, output_dir, "cells"), "amount"
    ) == to_multiset([(1.5,), (2,)])


def test_another_stream_may_not_continue_an_output(spark, folder, output_dir):
    folder.add("hourly_series", [make_reading("2009-01-01", 1)])
    with snapshots.publishing(
        spark, output_dir, "hourly_readings", stream_id=None, batch_id=5
    ):
        pass
    with pytest.raises(StreamingQueryException, match="progress folder"):
        stream_hourly_ingest(spark, folder.path, output_dir)


@pytest.mark.parametrize("job", [stream_hourly_ingest, stream_market_demand])
@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_a_stop_within_a_batch_loses_and_doubles_nothing(
    spark, small_dir, output_dir, monkeypatch, job, published
):
    publish = snapshots._publish

    def stopping(snapshot):
        is_second = snapshot.facts.get("batch_id") == 1
        if published or not is_second:
            publish(snapshot)
        if is_second:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(snapshots, "_publish", stopping)
        job(spark, small_dir, output_dir)
    expected = run_duckdb_query(specifications.load_statement(job.__name__), small_dir)
    assert_same_rows(job(spark, small_dir, output_dir), expected)


def test_only_days_with_a_repeated_hour_are_shuffled(spark, folder, output_dir):
    again = make_reading("2009-01-02 01:00", 2, reading_id=0, utc_offset_min=120)
    folder.add(
        "hourly_series",
        [*(make_reading(hour, 1) for hour in hourly_range("2009-01-01", 480)), again],
    )
    with shuffles_of_writes() as shuffled:
        table = stream_hourly_ingest(spark, folder.path, output_dir)
    assert collect_multiset(table, "amount", "deliveries") == {(1, 1): 479, (2, 2): 1}
    assert 0 < max(shuffled) <= 24
