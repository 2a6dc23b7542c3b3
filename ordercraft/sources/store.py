"""Published tables: read, replace in one step, append without rewriting.

Spark's own ``overwrite`` deletes the old files before the new ones exist, so a
failed build loses the table. Published tables therefore use a small snapshot
layout on any Hadoop-compatible file system:

    <table>/data-<id>/                       parquet files of one write
    <table>/_commits/<version>-claim         empty file, which one writer can create
    <table>/_commits/<version>-<kind>-<id>   empty marker, created last

A write lands its files first and becomes visible only when its marker is
created, so readers see the old snapshot until then and a failed write leaves
nothing visible behind. A ``replace`` marker starts a new snapshot; ``append``
markers add their folder to the current one. Readers take the latest
``replace`` and every ``append`` after it. Uncommitted folders are ignored.
Appends that meet get versions of their own; a replacement that another write
overtook raises instead of hiding that write.

Plain parquet paths (files or folders without ``_commits``) are read as they
are, so inputs delivered as ordinary parquet need no conversion.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def _child(path: str, name: str) -> str:
    return path.rstrip("/") + "/" + name


def _commits(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Committed writes of a table as (version, kind, id), oldest first."""
    fs, hpath = _jvm_path(spark, _child(table, COMMITS))
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        parts = name.split("-", 2)
        if len(parts) == 3 and parts[0].isdigit() and parts[1] in ("replace", "append"):
            out.append((int(parts[0]), parts[1], parts[2]))
    return sorted(out)


def is_snapshot_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a published table (it has a commit folder)."""
    return path_exists(spark, _child(path, COMMITS))


def snapshot_folders(spark: SparkSession, table: str) -> list[str]:
    """Data folders making up the current snapshot of ``table``."""
    commits = _commits(spark, table)
    start = max((i for i, c in enumerate(commits) if c[1] == "replace"), default=0)
    return [_child(table, f"data-{cid}") for _, _, cid in commits[start:]]


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a published snapshot table, or plain parquet at ``path``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    if is_snapshot_table(spark, path):
        folders = snapshot_folders(spark, path)
        if not folders:
            raise FileNotFoundError(f"table {path} has no committed snapshot")
        return reader.parquet(*folders)
    return reader.parquet(path)


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables (``<root>/<name>.parquet``)."""
    return read_table(spark, _child(root, f"{name}.parquet"))


def last_version(spark: SparkSession, table: str) -> int:
    """The newest version that a writer has claimed; 0 for a new table."""
    fs, folder = _jvm_path(spark, _child(table, COMMITS))
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(n.split("-")[0]) for n in names if n.split("-")[0].isdigit()), default=0)


def _claim(spark: SparkSession, table: str, version: int) -> bool:
    """Take a version; only one writer can, since the file is named by the version alone."""
    fs, claim = _jvm_path(spark, _child(_child(table, COMMITS), f"{version:08d}-claim"))
    fs.mkdirs(claim.getParent())
    try:
        return bool(fs.createNewFile(claim))
    except Py4JJavaError:  # some file systems raise where others return false
        if fs.exists(claim):
            return False
        raise


def settled_version(spark: SparkSession, table: str) -> int:
    """The newest version, for a replacement that derives from what is read next.

    Raises while another write is being committed, as a read might miss its rows.
    """
    seen = last_version(spark, table)
    if seen > max((v for v, _, _ in _commits(spark, table)), default=0):
        raise RuntimeError(f"a write to {table} is being committed")
    return seen


def stage_table(df: DataFrame, table: str) -> str:
    """Write ``df`` beside the data of ``table`` without showing it; returns its folder."""
    folder = _child(table, f"data-{uuid.uuid4().hex}")
    # A fresh, never-used folder: 'errorifexists' guards against collisions.
    df.write.mode("errorifexists").parquet(folder)
    return folder


def show_staged(spark: SparkSession, folder: str, kind: str = "replace", seen: int | None = None) -> str:
    """Claim a version for a staged folder and mark it. A replacement fails if another write came first."""
    table, cid = folder.rsplit("/data-", 1)
    version = (last_version(spark, table) if seen is None else seen) + 1
    while not _claim(spark, table, version):
        if kind == "replace":
            raise RuntimeError(f"another write to {table} came first; nothing was replaced")
        version += 1
    fs, marker = _jvm_path(spark, _child(_child(table, COMMITS), f"{version:08d}-{kind}-{cid}"))
    if not fs.createNewFile(marker):
        raise RuntimeError(f"version {version} of {table} is marked already")
    return folder


def replace_table(df: DataFrame, table: str, seen: int | None = None) -> str:
    """Publish ``df`` as the new content of ``table`` in one step.

    If writing fails, the previous snapshot stays the visible one. Returns the
    data folder of the new snapshot. Raises if another write was committed
    meanwhile, or after version ``seen`` if the new content derives from that.
    """
    spark = df.sparkSession
    seen = last_version(spark, table) if seen is None else seen
    return show_staged(spark, stage_table(df, table), "replace", seen)


def append_table(df: DataFrame, table: str) -> str:
    """Add the rows of ``df`` to ``table`` without rewriting existing rows.

    Creates the table when it does not exist yet.
    """
    spark, seen = df.sparkSession, last_version(df.sparkSession, table)
    kind = "append" if _commits(spark, table) else "replace"
    return show_staged(spark, stage_table(df, table), kind, seen)


VERSION_COLUMN = "_batch"


def append_versions(df: DataFrame, table: str, batch_id: int) -> str:
    """Add new versions of keyed rows, tagged with the batch that produced them.

    An upsert table written this way never rewrites old rows: each batch appends
    only the keys it changed, and :func:`read_latest` returns the newest version
    of every key. Appending the same batch twice (a replay after a failure)
    adds identical versions, so reads are unchanged. Batch ids must grow, so an
    upsert table belongs to one streaming query and its checkpoint.
    """
    return append_table(df.withColumn(VERSION_COLUMN, F.lit(batch_id).cast("long")), table)


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every key (one keyed aggregation, no window)."""
    values = [c for c in df.columns if c not in keys and c != VERSION_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(VERSION_COLUMN)).alias("_v")
    return df.groupBy(*keys).agg(newest).select(*keys, "_v.*")


def read_latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Read an upsert table written with :func:`append_versions`."""
    return latest_versions(read_table(spark, table), keys)


def compact_versions(spark: SparkSession, table: str, keys: list[str]) -> str:
    """Rewrite an upsert table as one version per key, in one step.

    Raises if a batch arrives meanwhile; its rows stay, and compaction can run again.
    """
    seen = settled_version(spark, table)
    current = read_table(spark, table)
    batch = current.agg(F.max(VERSION_COLUMN)).first()[0]
    latest = latest_versions(current, keys).withColumn(VERSION_COLUMN, F.lit(batch).cast("long"))
    return replace_table(latest, table, seen)


def write_snapshot_json(df: DataFrame, folder: str) -> str:
    """Save records as JSON lines in a new folder (an audit copy of a fetch)."""
    df.write.mode("errorifexists").json(folder)
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Uses ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``. Only a
    local session without either gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        conf = tempfile.mkdtemp(prefix="ordercraft-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for the tables one job run publishes.

    Lives under ``spark.ordercraft.workspace`` when set, else beside the
    session's checkpoint folder. Each call gets a folder of its own.
    """
    base = spark.conf.get("spark.ordercraft.workspace", None)
    if not base:
        base = _child(checkpoint_dir(spark), "ordercraft-work")
    return _child(base, f"{name}-{uuid.uuid4().hex[:12]}")


def published_dir(spark: SparkSession, name: str) -> str:
    """Where the ``(spark, root)`` jobs publish: ``spark.ordercraft.warehouse``, or a new folder.

    With that setting, a job that runs again replaces or extends the tables of its last run.
    """
    return spark.conf.get("spark.ordercraft.warehouse", None) or work_dir(spark, name)
