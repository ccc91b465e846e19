"""Spark session settings and shared output folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution, no UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "candlewick",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    local-mode session without one gets a fresh private folder; on a cluster a
    job that needs durable intermediate state fails loudly without one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a private folder; a cluster must name a shared one.
        import tempfile

        root = tempfile.mkdtemp(prefix="candlewick-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir or "
                           "SparkContext.setCheckpointDir to a shared path")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Bytes of rows handed to a Python function at once, where the session names no other bound: 10,000 long texts
#: and what is made of them would fill a worker.
BATCH_BYTES = 1 << 20

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its functions.

    Zips the package once per application into the shared checkpoint folder,
    on whatever file system that is, and adds it with ``addPyFile``. Also
    bounds the bytes of each batch that such functions get.
    """
    import io
    import pathlib
    import zipfile

    batch_limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(batch_limit, None) is None:
        spark.conf.set(batch_limit, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'python')}/{package.name}.zip")
    stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    stream.write(packed.getvalue())
    stream.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(sc.applicationId)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """The results of independent jobs, run two at a time: one has the cores while the other is planned or ends in few tasks."""
    ship_package(spark)
    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(lambda job: job(), map(inheritable_thread_target(spark), jobs)))
