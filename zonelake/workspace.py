"""Scratch space on the cluster's shared storage.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
Only directories created by this module in the current process are ever deleted.
"""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from zonelake import storage

_process_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_supplied_contexts: WeakSet = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating a temporary one in local mode if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when its scope or the application ends."""
    return f"{_scope_folder.get() or _get_process_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table", **write_options: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**write_options).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        fs, path = storage.resolve_fs_path(df.sparkSession, _table_folders.pop(df))
        fs.delete(path, True)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    if spark.sparkContext in _supplied_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    uri = f"{_get_process_folder(spark)}/library-{uuid.uuid4().hex[:12]}.zip"
    storage.write_bytes(spark, uri, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.resolve_fs_path(spark, uri)[1].toString())
    _supplied_contexts.add(spark.sparkContext)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running jobs."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = storage.resolve_fs_path(spark, scope_dir)
        fs.delete(path, True)


def _get_process_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    if root not in _process_folders:
        process_dir = f"{root}/zonelake-{uuid.uuid4().hex}"
        fs, path = storage.resolve_fs_path(spark, process_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _process_folders[root] = process_dir
    return _process_folders[root]
