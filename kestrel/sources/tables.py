"""Loading the raw tables and choosing where jobs write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """One raw table stored as ``<root>/<name>.parquet``, with the file's own schema
    or a declared one.

    Column pruning and filter pushdown reach the scan through Catalyst, so
    callers simply select what they need.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when neither is set, as in local tests, a fresh folder
    is made and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="kestrel-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back, so that
    several steps can use it without working it out again."""
    path = f"{output_root(df.sparkSession)}/kestrel/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_tag(root: str) -> str:
    """Short, stable folder name for an input location: its last path part and
    a hash of the whole path, so outputs of different inputs never mix."""
    import hashlib

    clean = root.rstrip("/")
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1]) or "root"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def job_path(spark: SparkSession, root: str, job: str, table: str) -> str:
    """Output location of one table of one job run on the inputs in ``root``.
    Outputs, checkpoints and resumable state are kept per input location, so
    a rerun on the same inputs resumes and a run on other inputs starts fresh."""
    return f"{output_root(spark)}/kestrel/{input_tag(root)}/{job}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for paths that are read with Python I/O."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "read_table",
    "table_path",
    "output_root",
    "stored",
    "job_path",
    "input_tag",
    "path_exists",
    "is_folder",
    "local_path",
]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """A short tag that changes whenever one of the named input tables
    changes (size and modification time of every file below it)."""
    import hashlib

    parts = []
    for name in names:
        jpath, fs = _fs(spark, table_path(root, name))
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:12]


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and read it back; when the path already
    holds a finished copy it is reused.  The copy is written to a fresh
    sibling folder and renamed into place, so concurrent writers never leave a
    partial table behind."""
    done, fs = _fs(spark, path)
    if not fs.exists(done):
        staging = f"{path}.staging-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staging)
        src, _ = _fs(spark, staging)
        if not fs.rename(src, done):
            if not fs.exists(done):
                raise OSError(f"could not move {staging} to {path}")
            # another writer finished first: drop the copy this call made
            fs.delete(src, True)
    return spark.read.parquet(path)
