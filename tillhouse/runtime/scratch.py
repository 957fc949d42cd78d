"""Intermediate results stored in the shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.parquet import COMPACT_WRITE_OPTIONS
from tillhouse.runtime.sizing import is_small

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder under the checkpoint folder."""
    return get_checkpoint_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream and
    gives Spark accurate size statistics for join planning. The files are deleted when the
    enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.

    Use ``compact`` for data that is rescanned but is never the small side of a join.
    """
    folder = new_scratch_folder(rows.sparkSession, "scratch")
    rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(
        folder.path
    )
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        scoped_folders.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is so small that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scope's :func:`materialize` files on exit. For steps that write their results."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.hadoop_path, True)
