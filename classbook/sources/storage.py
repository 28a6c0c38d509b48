"""File-system helpers on the Hadoop FileSystem API of the session.

Paths may be local, HDFS or object-store URIs; everything goes through the
same ``FileSystem`` the Spark job uses, so the code behaves the same on a
laptop and on a cluster. These helpers use the JVM gateway of a classic
(non-Connect) session.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for job state."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state: ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. A cluster
    deployment must name one; only a single-machine ``local`` session that
    names none gets a fresh temporary folder (set as its checkpoint folder).
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="classbook-state-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise NoSharedFolder(
        "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors share"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's state."""
    return "/".join([shared_dir(spark), "classbook", *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; True when this call created it.

    The text goes to a uniquely named temporary file first and is then
    renamed, so readers never see a partly written file. Renaming onto an
    existing name fails instead of replacing it, which makes the creation a
    commit point.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return False
    done = bool(fs.rename(tmp, p))
    if not done:
        fs.delete(tmp, False)
    return done


def write_json_atomic(spark: SparkSession, path: str, payload: dict) -> bool:
    return write_text_atomic(spark, path, json.dumps(payload, sort_keys=True))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet that keeps little of ids in sequence: only their differences."""
    compact = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}
    df.write.mode(mode).options(**compact).parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an argument's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the listed input files (path, length, modification time).

    The same inputs give the same digest, so a restarted job finds the state
    of its earlier attempt; any changed input gives a new one.
    """
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}|missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()
