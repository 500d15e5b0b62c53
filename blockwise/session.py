"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound for sides that may be broadcast (rows of a few narrow columns, tens of MB at most);
# anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 500_000


def use_utc(spark: SparkSession) -> None:
    """All times of the data model are UTC; day, month and text renderings depend on this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (shared storage). Only a local session without it, such as a test
    session, gets a fresh folder of its own.
    """
    found = _configured_checkpoint_dir(spark)
    if not found:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = tempfile.mkdtemp(prefix="blockwise-")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
    except Exception:
        pass
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job; runs never collide."""
    return f"{shared_dir(spark)}/blockwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before overwriting a location the plan reads from and wherever a later action must see
    exactly the rows an earlier one saw.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parallelism(df: DataFrame) -> int:
    """Partitions for a range repartition of ``df``: ``spark.sql.shuffle.partitions``.

    Range partitioning is not resized at run time, so size that setting for the cluster. (Asking
    the input for its partition count is not used: on an adaptive plan it runs the upstream stages.)
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after proving its size; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits(df, max_rows) else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per session.

    Needed only by stages that run Python on executors; the archive goes to the shared folder.
    """
    import os
    import zipfile

    if spark.conf.get("spark.blockwise.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "package")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if "://" in target:
        # A remote shared folder: build the archive on the driver; addPyFile serves it to executors.
        target = tempfile.mkdtemp(prefix="blockwise-package-")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "blockwise.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("blockwise", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.blockwise.shipped", "true")
