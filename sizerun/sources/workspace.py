"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate
size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sizerun.session import is_single_machine, temporary_settings
from sizerun.sources.file_system import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_stage_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured unless the session runs on a single machine, where it defaults to a
    temporary folder that is removed on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="sizerun-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_folder}")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder in the shared folder, removed at the latest when Spark exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete materialized tables and temporary folders this thread made in the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write `rows` to a temporary table for reuse. `options` go to the Parquet writer.

    The table is kept until it is passed to `release` or Spark exits.
    """
    folder = create_temporary_folder(rows.sparkSession)
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        table = write_table(rows, folder.path, **options)
    _stage_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if folder := _stage_folders.pop(table, None):
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
