"""Where jobs put what they write.

Published tables, snapshots and streaming checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  A job never invents a
machine-local folder on a cluster: when the setting is missing on a cluster it
fails; only a local session (tests, a laptop) gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and published tables.

    The folder configured as ``spark.checkpoint.dir`` is used as it is (Spark
    itself checkpoints into a per-application folder below it), so tables
    published there outlive one application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster"
        )
    local = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/blotter/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Jobs that run Python on executors (such as the feed data source) need it
    there.  A zip of the package is handed to
    ``addPyFile`` once per application, as ``--py-files`` would; where the
    package is installed on the cluster this is harmless.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="blotter-pyfiles-")) / "blotter.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in package.rglob("*"):
            if path.suffix in (".py", ".sql"):
                zf.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def table_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """The stable location of a table published from one data folder.

    Successive runs add snapshots to the same table, each replacing the last
    for readers; streams keep their checkpoints beside it and resume there.
    """
    import hashlib

    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/blotter/published/{source}/{name}"
