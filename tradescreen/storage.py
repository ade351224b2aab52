"""Where jobs keep what they store: a folder under the cluster's checkpoint dir.

Stored stages, streaming checkpoints and resumable runs must live on storage all
executors share, so the root is read from the session (``spark.checkpoint.dir``
or the SparkContext checkpoint dir). Only a local session, whose one machine
shares every folder with itself, gets a temporary folder when it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, or an error when a cluster session names none."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tradescreen-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "shared by all executors; jobs keep their stored stages there")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root for a named job and stage."""
    return "/".join([shared_root(spark), "tradescreen", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


COMMIT_MARKER = "_COMMITTED"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that the write to ``path`` finished.

    Written by the job after its write returns, because committers do not all
    leave a marker (dynamic partition overwrite leaves no _SUCCESS behind).
    """
    write_text(spark, f"{path}/{COMMIT_MARKER}", "")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was marked complete by :func:`mark_complete`."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a pointer or marker) through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back.

    Cuts the lineage, so that what follows never computes it again, and
    survives the loss of executors.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", partition: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new version folder under ``path`` and then point ``path/_CURRENT`` at it.

    Readers that go through :func:`read_published` see either the old or the new
    table, never a half-written one, also on object stores without atomic rename.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:16]}"
    writer = df.write.format(fmt).partitionBy(*partition)
    (writer.option("header", True) if fmt == "csv" else writer).save(f"{path}/{version}")
    write_text(spark, f"{path}/_CURRENT", version)
    return f"{path}/{version}"


def point_at(spark: SparkSession, path: str, table: str) -> None:
    """Make a table that is stored elsewhere the current version of ``path``."""
    write_text(spark, f"{path}/_CURRENT", table)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    version = read_text(spark, f"{path}/_CURRENT")
    if version is None:
        return None
    version = version.strip()
    return spark.read.format(fmt).load(version if "/" in version else f"{path}/{version}")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the paths with their sizes and modification times.

    Stored stages are keyed by it, so a changed input gets new stages.
    """
    import hashlib

    h = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]
