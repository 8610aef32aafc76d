"""Session settings and the shared working folder.

Jobs never pick a machine-local folder on a cluster.  Everything they write for
their own use (checkpoints, quarantine tables, publish runs, stream state) goes
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
``local[...]`` session without that setting gets a fresh temporary folder,
which is what tests and laptop runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; a deployment passes them to its builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Start wide and let AQE merge small shuffle partitions to ~128 MB each.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Hot customers and products: let AQE split oversized join partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a temporary folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        sc = None
    if sc is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return root.rstrip("/")
    root = root or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
