"""Where jobs write table versions, state and streaming checkpoints.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor (or a restarted driver) can read
them. Each job run takes a fresh sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect: only the session setting is visible
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: configure a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    The SparkContext's checkpoint folder is taken from ``spark.checkpoint.dir``
    when the session names one but the context has none yet.
    """
    spark = df.sparkSession
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session has no local context; the server's setting applies
        return df.checkpoint()
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark), "keyfeed", job, uuid.uuid4().hex)


def sub(path: str, *parts: str) -> str:
    return posixpath.join(path, *parts)


def version_id() -> str:
    """A new, time-ordered folder value; a letter first keeps it a string in partition discovery."""
    import time

    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def new_version(base: str, name: str = "v") -> str:
    """A fresh ``<base>/<name>=<id>`` folder. Writers never overwrite: every attempt gets its own."""
    return posixpath.join(base, f"{name}={version_id()}")


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path pattern and whose write has finished, which Spark marks with a ``_SUCCESS`` file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(pattern, "_SUCCESS"))
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def latest_version(spark: SparkSession, base: str, name: str = "v") -> str | None:
    """The newest ``<name>=<id>`` folder under ``base`` whose write has finished, or None."""
    found = complete_folders(spark, posixpath.join(base, f"{name}=*"))
    return posixpath.join(base, posixpath.basename(found[-1])) if found else None


def ship_package_by_value() -> None:
    """Let Python tasks run keyfeed code without the package installed on the workers.

    Functions sent to executors (pandas UDFs, data source readers) are then
    pickled with their code instead of by module reference. Installing the
    package on every worker (or ``--py-files``) works as well.
    """
    import keyfeed
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(keyfeed)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, as ``--py-files`` does, once per application.

    Python tasks can then import it where it isn't installed, and what a module
    keeps in memory serves all tasks of a Python worker.
    """
    import os
    import tempfile
    import zipfile

    import keyfeed
    from pyspark import cloudpickle

    if keyfeed.__name__ in cloudpickle.list_registry_pickle_by_value():
        # Executors import the package from now on; copies of its classes would differ from those.
        cloudpickle.unregister_pickle_by_value(keyfeed)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keyfeed-code-"), "keyfeed-code.zip")
    with zipfile.ZipFile(archive, "w") as code:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    code.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
