"""Fault injection helpers for interrupting or disrupting a running job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest

from gridframe.sources.snapshots import MARKER_FILE, Snapshot


def count_publications(output_dir: str) -> Counter:
    """Return the number of published snapshots for each name."""
    return Counter(
        str(marker.parents[1].relative_to(output_dir))
        for marker in Path(output_dir).rglob(MARKER_FILE)
    )


@contextmanager
def stopped_before_writing(table: str, within: str = "") -> Iterator[None]:
    """Inject and expect an ``InterruptedError`` before ``table`` is written to a path containing ``within``."""
    original_write = Snapshot.write

    def failing_write(snapshot, name, *args):
        if name == table and within in snapshot.path:
            raise InterruptedError
        return original_write(snapshot, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "write", failing_write)
        yield


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly drop all shuffle output, with exponential backoff so that the job finishes even on a slow machine."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output():
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
        assert fault_thread.is_alive()
    finally:
        stop_event.set()
        fault_thread.join()
