"""Where jobs write, how runs are named, and size checks before broadcasting.

Jobs write their outputs under a shared work root. On a cluster that root is
the folder named by ``spark.checkpoint.dir``, which every executor can reach;
the library never falls back to a machine-local folder there. In local mode,
when no checkpoint folder is configured, a fresh temporary folder is created
and registered as the checkpoint folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a lookup side broadcast to every task. The size is
# measured before broadcasting (see ``estimated_bytes``), far below Spark's own
# limit on broadcast tables, so a manifest of millions of short rows is still
# broadcast instead of shuffling the large side of the join.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="labelsieve-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/labelsieve/{purpose}/{uuid.uuid4().hex}"


def new_run_id(prefix: str, now: datetime | None = None) -> str:
    """A run name: prefix, UTC start time to the second, and a unique suffix.

    The suffix keeps two runs started in the same second apart.
    """
    now = now or datetime.now(timezone.utc)
    return f"{prefix}_{now.strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:12]}"


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if "://" not in p:
        p = "file:" + os.path.abspath(p)
    elif p.startswith("file://"):
        p = "file:" + p[len("file://"):]
    return p + "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    na, nb = _norm(a), _norm(b)
    return na.startswith(nb) or nb.startswith(na)


def refuse_overlap(inputs: list[str], output: str) -> None:
    """Raise when the output location overlaps any input location."""
    for i in inputs:
        if paths_overlap(i, output):
            raise ValueError(f"output location {output!r} overlaps input {i!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among the ``keys`` rows.

    A semi-join; the smallest and largest key also bound the scan, so that row
    groups outside that range are skipped.
    """
    distinct = keys.select(column).distinct()
    ends = distinct.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    return df.where(F.col(column).between(F.lit(ends["low"]), F.lit(ends["high"]))).join(distinct, column, "left_semi")


def estimated_bytes(df: DataFrame) -> Column:
    """Aggregate estimating the in-memory size of ``df``'s rows: each row's
    JSON text plus a fixed per-row overhead."""
    row = F.to_json(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns]))
    return F.coalesce(F.sum(F.length(row) + F.lit(32)), F.lit(0))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the rows' size; otherwise leave
    the join to the planner (sort-merge, with adaptive skew handling)."""
    size = df.agg(estimated_bytes(df).alias("b")).first()["b"]
    return F.broadcast(df) if size <= max_bytes else df
