"""Where stored results go, and how they are written.

Results and stream checkpoints live under one shared root. The root is the
session setting ``spark.lotledger.output.dir`` when present, otherwise a
``lotledger`` folder inside the cluster's ``spark.checkpoint.dir``. Only on a
local master with neither set does the library make a scratch folder of its
own; on a cluster that is an error, since a machine-local folder would not
survive the loss of an executor.

Stored results are versioned: every write goes to a fresh ``v=<version>``
folder under the result's folder and nothing is ever deleted. Spark's commit
marker ``_SUCCESS`` tells a complete version from one cut short by a failure;
readers take the newest complete version. A rerun therefore replaces a result
(readers see only the new version) without appending to it, and a crashed
write leaves nothing that a reader would pick up.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.lotledger.output.dir"
VERSION_PREFIX = "v="
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a scratch folder is made only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        configured = tempfile.mkdtemp(prefix="lotledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for stored results and stream checkpoints."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if base is None:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # A SparkContext checkpoint folder has a per-application child; use its parent.
            base = current.rstrip("/").rsplit("/", 1)[0]
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="lotledger-out-")
        spark.conf.set(OUTPUT_DIR_CONF, base)
        return base
    return f"{base.rstrip('/')}/lotledger"


def source_key(source: str) -> str:
    """Short stable name for an input location, so results of different inputs never mix."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    tail = source.rstrip("/").rsplit("/", 1)[-1].replace(".", "_") or "root"
    return f"{tail}-{digest}"


def result_dir(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Folder of one job's results for one input: ``<root>/<job>/<source key>/<parts...>``."""
    return "/".join([output_root(spark), job, source_key(source), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stored table at ``path`` finished its commit."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version() -> str:
    """A version name that sorts after every earlier one made on this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete version folders under ``table_dir``, oldest first."""
    if not path_exists(spark, table_dir):
        return []
    fs, hpath = _fs(spark, table_dir)
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if is_complete(spark, f"{table_dir.rstrip('/')}/{name}"):
                names.append(name)
    return sorted(names)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = complete_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def store_version(df: DataFrame, table_dir: str, version: str | None = None, fmt: str = "parquet", by: str | None = None) -> str:
    """Write ``df`` as a new version under ``table_dir``, in a folder for each value of ``by``, and return its folder."""
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version or new_version()}"
    df.write.mode("errorifexists").format(fmt).save(path, partitionBy=by)
    return path


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.format(fmt).load(path)


def store_and_read(df: DataFrame, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the newest version and return the stored rows, lineage cut."""
    path = store_version(df, table_dir, fmt=fmt)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def new_folder(spark: SparkSession) -> str:
    """Path of a new folder below the session's shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and return the stored rows.

    This computes the rows once, cuts their lineage and leaves them where every executor can read them,
    so a later job survives the loss of any executor.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a ``settled`` whose tables are deleted at the end of the block.

    Within the block, Spark also deletes the shuffle files of each query as soon as it has ended.
    """
    folders = []

    def settle(df: DataFrame) -> DataFrame:
        folders.append(new_folder(spark))
        df.write.parquet(folders[-1], compression="zstd")
        return spark.read.schema(df.schema).parquet(folders[-1])

    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield settle
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
        for folder in folders:
            fs, hpath = _fs(spark, folder)
            fs.delete(hpath, True)


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the present state of files: it changes when any is added, removed or rewritten."""
    found = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]
