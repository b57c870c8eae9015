"""Where jobs keep intermediate state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The session's setting is used as it is. Only a local-mode session without one gets a
    fresh folder under the machine's temporary directory; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        conf = tempfile.mkdtemp(prefix="sparkpatterns-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared checkpoint folder that does not exist yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class RoundTable:
    """The state of an iterative job, stored in the shared checkpoint folder after every round.

    Storing a state cuts its lineage, so a lost executor costs the re-read of a file and not the
    rounds before it. Each write then deletes the state that this object stored before, so
    nothing that still reads the old state may be used after it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._path = spark, name, None

    def write(self, state: DataFrame) -> DataFrame:
        """``state`` stored as Parquet and read again."""
        path = fresh_folder(self._spark, self._name)
        state.write.parquet(path)
        if self._path:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._path = path
        return self._spark.read.schema(state.schema).parquet(path)
