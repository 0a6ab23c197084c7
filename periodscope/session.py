"""Where jobs keep what they write.

Stored tables, stream checkpoints and lineage cuts go under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  On a local master with no
such setting a private folder is created once per session, so tests and
laptops work; on a cluster the setting is required, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from periodscope.sources import versions


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, without a trailing slash."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can "
            "reach (for example on HDFS or object storage)"
        )
    local = tempfile.mkdtemp(prefix="periodscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def input_tag(path: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never collide."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stable_root(spark: SparkSession) -> str:
    """Shared folder that is the same for every application with the same setting.

    Spark gives each application its own folder below the one configured; results that a later
    application should find lie beside it.
    """
    own = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own.rsplit("/", 1)[0]).rstrip("/")


def table_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for the stored tables of ``job`` run over ``source``.

    A rerun over the same input, in this or a later application, writes to the same place and replaces it.
    """
    return f"{stable_root(spark)}/periodscope/tables/{job}/{input_tag(source)}"


def files_under(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every file of the tables at ``paths`` with its time and length, which tell whether it was rewritten."""
    return spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for the checkpoint and output of a streaming job over the files of ``source``.

    Later calls continue where the last one stopped and take up new files.  If a file that the
    stream may have read was rewritten or removed, its rows cannot be taken back, so a new folder starts.
    """
    home = f"{stable_root(spark)}/periodscope/streams/{job}/{input_tag(source)}"
    files = files_under(spark, [source])
    number = versions.read_number(spark, f"{home}/generation")
    if number and spark.read.parquet(f"{home}/{number}/files").exceptAll(files).limit(1).count():
        number += 1
    number = number or 1
    files.write.mode("overwrite").parquet(f"{home}/{number}/files")
    versions.write_number(spark, f"{home}/generation", number)
    return f"{home}/{number}"
