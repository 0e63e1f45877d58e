"""Session-level settings shared by the jobs.

Jobs that write state or intermediate tables put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. It is read from the session and never
invented here: on a cluster only the operator knows which folder every executor
can reach.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, without a trailing slash."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-Parquet-file-per-table tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (``mapInPandas``, grouped state) need the
    package there. Clusters normally deploy it with ``--py-files``; this adds a
    zip of the installed package once per application so notebooks and local
    runs work the same way. The zip is written to a fresh temporary folder on
    the machine running the Spark driver, from where Spark distributes it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="keyflow-pkg-")) / "keyflow.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for path in package.rglob("*.py"):
            zf.write(path, (Path(package.name) / path.relative_to(package)).as_posix())
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
