"""Writing and replacing Parquet tables, and locating a job's shared output folder.

Jobs write their tables under a folder every executor can reach. When no
output folder is given, they use the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. Reading a written table back
also cuts the lineage of long plans, so a lost executor never recomputes a
whole ingest.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Parts of a table that is merged by key: a merge rewrites those that its keys fall in.
PARTS = 64
_LIST, _END = ".list", "complete"
_ABOUT = "about.json"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the cluster names none."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass an output folder."
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/crease/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass(frozen=True)
class Version:
    """One state of a table: its name, its number of parts, what it was built from, and the folders it is in."""

    name: str
    parts: int
    source: str
    folders: list[str]


def replace_table(spark: SparkSession, df: DataFrame, path: str, key: str | None = None, source: str = "") -> str:
    """Make ``df`` the new version of the table at ``path``; return the version's own folder.

    ``df`` may read the table it replaces, which may be a folder or a single file and stays as it is.
    Versions lie beside it in ``_versions``, where a small list of folders, written last, makes one
    current. So :func:`read_back` finds either the version before or the new one in full, wherever
    the job stops and on any file system. One job at a time may write a table.

    With ``key``, rows are kept in parts by the hash of that column, for :func:`replace_rows`.
    ``source`` is a note kept with the version, such as the version of a table that it was built from.
    """
    folder = _new_version(spark, path)
    parts = _write_parts(spark, df, folder, key) if key else []
    if parts:
        return _publish(spark, folder, PARTS, source, parts)
    return _publish(spark, folder, 1, source, [write_table(df, f"{folder}/all")])


def replace_rows(
    spark: SparkSession, rows: DataFrame, path: str, key: str, keys: DataFrame, stored: DataFrame | None = None
) -> str:
    """Make a new version of the table at ``path``, with ``rows`` in place of all that have one of the ``keys``.

    ``keys`` has the one column ``key``. Only the parts that such keys fall in are read and written;
    the new version lists the others where they are. A table that isn't kept in parts yet, or whose
    rows come from ``stored`` instead, is written in full. The same call again gives the same table.
    """
    last = current_version(spark, path) if stored is None else None
    if last is None or last.parts == 1:
        before = read_back(spark, path) if stored is None else stored
        return replace_table(spark, _with_rows(rows, before, key, keys), path, key)
    touched = {f"part={r['part']}" for r in keys.select(_part(key, last.parts).alias("part")).distinct().collect()}
    old = [f for f in last.folders if f.rpartition("/")[2] in touched]
    folder = _new_version(spark, path)
    merged = _with_rows(rows, spark.read.parquet(*old), key, keys) if old else rows
    left = [f for f in last.folders if f not in old] + _write_parts(spark, merged, folder, key, last.parts)
    return _publish(spark, folder, last.parts, "", left) if left else replace_table(spark, merged, path)


def changes(spark: SparkSession, path: str, since: str) -> tuple[DataFrame, DataFrame]:
    """The rows before and now of all parts that differ between version ``since`` of a table and the current one."""
    before, now = _read_list(spark, path, since), current_version(spark, path)
    sides = [f for f in before.folders if f not in now.folders], [f for f in now.folders if f not in before.folders]
    none = spark.read.parquet(*now.folders).limit(0)
    return tuple(spark.read.parquet(*folders) if folders else none for folders in sides)


def _with_rows(rows: DataFrame, before: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    return rows.unionByName(before.select(*rows.columns).join(keys, key, "left_anti").select(*rows.columns))


def _part(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count))


def _new_version(spark: SparkSession, path: str) -> str:
    fs, folder, _ = _fs(spark, _versions(path))
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(n.split("-")[0]) for n in names), default=0) + 1
    return f"{_versions(path)}/{number:010d}-{uuid.uuid4().hex}"


def _write_parts(spark: SparkSession, df: DataFrame, version: str, key: str, count: int = PARTS) -> list[str]:
    """Write ``df`` with a folder for each part that has rows; large parts get several files."""
    parted = df.withColumn("part", _part(key, count))
    write_table(parted.hint("rebalance", F.col("part")), version, ("part",))
    fs, folder, _ = _fs(spark, version)
    return sorted(f"{version}/{n}" for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.startswith("part="))


def _publish(spark: SparkSession, folder: str, parts: int, source: str, folders: list[str]) -> str:
    names = [f.removeprefix(f"{folder.rpartition('/')[0]}/") for f in folders]
    write_bytes(spark, f"{folder}{_LIST}", "\n".join([str(parts), source, *names, _END]).encode())
    return folder


def remove_version(spark: SparkSession, version: str) -> None:
    """Remove a version that this run got from :func:`replace_table` (without ``key``) or :func:`write_table` and has replaced since."""
    for path in (f"{version}{_LIST}", version):
        fs, target, _ = _fs(spark, path)
        fs.delete(target, True)


def _versions(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_versions/{name}"


def _read_list(spark: SparkSession, path: str, name: str) -> Version | None:
    """The version with this name; None if its writing has stopped."""
    fs, file, jvm = _fs(spark, f"{_versions(path)}/{name}{_LIST}")
    stream = fs.open(file)
    try:
        lines = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()
    if lines[-1] != _END:
        return None
    parts, source, *folders = lines[:-1]
    return Version(name, int(parts), source, [f"{_versions(path)}/{f}" for f in folders])


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest complete version of the table at ``path``; None if it has only plain files."""
    fs, folder, _ = _fs(spark, _versions(path))
    files = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    names = sorted((n.removesuffix(_LIST) for n in files if n.endswith(_LIST)), reverse=True)
    return next((v for v in (_read_list(spark, path, n) for n in names) if v), None)


def save_model(spark: SparkSession, model: MLWritable, path: str, about: dict) -> str:
    """Store ``model`` as the newest version at ``path`` and return its folder; earlier versions stay.

    The folder holds the fitted model in ``model`` and what is to be known ``about`` it in
    ``about.json``. That file is written last: a version without it is incomplete.
    """
    folder = _new_version(spark, path)
    model.write().save(f"{folder}/model")
    write_bytes(spark, f"{folder}/{_ABOUT}", json.dumps(about, indent=2).encode())
    return folder


def newest_model(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the model at ``path``, for the ``load`` of its class."""
    fs, folder, jvm = _fs(spark, _versions(path))
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    return next((f"{_versions(path)}/{n}" for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{n}/{_ABOUT}"))), None)


def swap_folder(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Replace the folder at ``path`` with ``df``, which may read it, while nothing else uses it.

    The old copy moves aside first and is removed last. After a stop between the two it is
    found beside ``path``, its name ending in ``.retired-`` and a tag.
    """
    tag = uuid.uuid4().hex
    staging = write_table(df, f"{path.rstrip('/')}.staging-{tag}", partition_by)
    fs, target, jvm = _fs(spark, path)
    retired = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.retired-{tag}")
    if not fs.rename(target, retired):
        raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        fs.rename(retired, target)
        raise RuntimeError(f"could not move {staging} into place")
    fs.delete(retired, True)
    return path


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``: its current version, or the Parquet files themselves."""
    version = current_version(spark, path)
    return spark.read.parquet(*version.folders if version else [path])


def count_rows(spark: SparkSession, named_paths: dict[str, str]) -> DataFrame:
    """``(table_name, rows)`` read back from each stored table."""
    parts = [
        read_back(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, p in named_paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_bytes(spark: SparkSession, path: str, data: bytes) -> str:
    """Write a small file from the driver to a path that Spark can reach."""
    fs, target, _ = _fs(spark, path)
    out = fs.create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path
