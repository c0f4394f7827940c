"""Where jobs write, and how a written table is committed exactly once.

Jobs that write tables (loaders, the report suite, session facts, merges)
resolve their root folder from the session: ``spark.checkpoint.dir`` if set,
else the SparkContext's checkpoint folder.  Only in local mode, when neither is
set, is a fresh folder under the system temporary directory used (and set as
the checkpoint folder), since a machine-local folder is not shared by a
cluster's executors.

A table is written into a new ``attempt-<uuid>`` folder and then committed by
creating a small ``_COMMITTED`` marker next to it that names the attempt.
Readers only follow the marker, so a run that stops half way leaves no
visible partial table, and a rerun either finds the marker (and skips the
work) or writes a new attempt.  Nothing is ever deleted: stale attempts stay
behind for the operator to inspect or clean up.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"

#: Raise this when kept state (streams, merged tables) can no longer be read by newer code.
STATE_VERSION = 2


def work_root(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="visitlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


@functools.cache
def code_version() -> str:
    """Fingerprint of this library's source, so that results of other code are never resumed."""
    h = hashlib.sha256()
    package = Path(__file__).resolve().parent.parent
    for path in sorted(package.rglob("*.py")):
        h.update(str(path.relative_to(package)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over the input ``source``, whatever files arrive there later."""
    return f"{work_root(spark)}/visitlens/{job}/{fingerprint(source)}-{STATE_VERSION}"


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present content of ``paths``: their files with size and time, and this library's code.

    Batch jobs write under it, so that a rerun resumes only if its input is unchanged.
    """
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return fingerprint("\n".join([code_version(), *sorted(found)]))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if it already exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def committed(spark: SparkSession, target: str) -> str | None:
    """The data folder committed at ``target``, or None."""
    marker = f"{target}/{MARKER}"
    if not exists(spark, marker):
        return None
    return f"{target}/{read_text(spark, marker).strip()}"


def write_once(df: DataFrame, target: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table at ``target`` unless one is committed; return its data folder."""
    spark = df.sparkSession
    done = committed(spark, target)
    if done is not None:
        return done
    name = f"attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/{name}")
    if not create_text(spark, f"{target}/{MARKER}", name):
        # Another run committed first; its table wins and ours stays unused.
        return committed(spark, target)
    return f"{target}/{name}"


def read_committed(spark: SparkSession, target: str) -> DataFrame:
    path = committed(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed table at {target}")
    return spark.read.parquet(path)
