"""Session defaults, shared scratch space and side-by-side Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Results never depend on these settings; any session works.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staged_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("gridframe").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The Hadoop file system of ``path`` and the path as that file system expects it."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may do without the setting."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridframe-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder in the shared space; it is removed when the application ends."""
    folder = f"{get_shared_dir(spark)}/gridframe-{label}-{uuid.uuid4().hex}"
    files, location = resolve_hadoop_path(spark, folder)
    files.mkdirs(location)
    files.deleteOnExit(location)
    return folder


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared scratch space and read it back.

    The copy is computed once, survives the loss of executors and has a measured size, so Spark
    broadcasts it only when it really is below the session's threshold and shuffles it otherwise.
    """
    spark = frame.sparkSession
    folder = create_scratch_dir(spark, label)
    frame.write.mode("append").parquet(folder)
    staged = spark.read.schema(frame.schema).parquet(folder)
    _staged_dirs[staged] = folder
    _scratch_scope.get([]).append(staged)
    return staged


def release_staged(staged: DataFrame) -> None:
    """Free the scratch folder that :func:`stage` made for a frame that is no longer needed; ignore any other frame."""
    if folder := _staged_dirs.pop(staged, None):
        files, location = resolve_hadoop_path(staged.sparkSession, folder)
        files.delete(location, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release whatever is staged inside the block when it ends. For steps whose results are all published."""
    staged: list[DataFrame] = []
    outer = _scratch_scope.set(staged)
    try:
        yield
    finally:
        _scratch_scope.reset(outer)
        for frame in staged:
            release_staged(frame)


def staging(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function's result be staged, and whatever it staged on the way be released."""

    @wraps(compute)
    def run(*arguments: Any, **options: Any) -> DataFrame:
        outside = copy_context()
        with scratch_scope():
            return outside.run(
                stage, compute(*arguments, **options), compute.__name__.strip("_")
            )

    return run


def stage_and_count(
    frame: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`stage`, also counting the rows that meet ``condition`` during the same pass."""
    seen = Observation()
    staged = stage(
        frame.observe(seen, F.expr(f"count_if({condition}) AS matches")), label
    )
    return staged, seen.get["matches"]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = 8
) -> list[Any]:
    """Run independent Spark actions side by side, so short ones do not leave the cluster idle.

    Results come back in the order given. A failure is raised once the other actions have ended.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [action.result() for action in running]


def stage_concurrently(**frames: DataFrame) -> list[DataFrame]:
    """Stage several independent frames side by side, each labelled by its keyword."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, *(partial(stage, frame, label) for label, frame in frames.items())
    )
