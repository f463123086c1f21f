"""Session settings and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by `spark.checkpoint.dir`, which on a cluster must be a
shared file system. Only when it is unset and Spark runs in local mode does
the library pick a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

#: Archives already sent, by application.
SHIPPED: set[str] = set()

# Settings the jobs are designed for; all are runtime SQL settings.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "yieldcast", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local use and tests; clusters configure their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint dir). If both
    are unset in local mode, a new temporary folder is created and registered;
    on a cluster an unset value is an error, as a machine-local folder would
    not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        conf = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        conf = None
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="yieldcast-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, as a zip
    file that Spark distributes; executors need no copy of their own."""
    context = spark.sparkContext
    name = f"yieldcast-{context.applicationId}.zip"
    if name in SHIPPED:
        return
    source = Path(__file__).resolve().parent
    archive = os.path.join(tempfile.mkdtemp(prefix="yieldcast-"), name)
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(source.rglob("*.py")):
            z.write(file, file.relative_to(source.parent))
    context.addPyFile(archive)
    SHIPPED.add(name)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table once into a job's work folder and read it from there.

    Later steps then start from shared files: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
