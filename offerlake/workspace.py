"""Materialization of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Paths of the tables written so far by the innermost active `self_cleaning` call.
_owned_tables: ContextVar[list[str]] = ContextVar("own_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="offerlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, or else a new unique path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/offerlake-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so that Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. In a loop that estimate multiplies
    with every join, until small tables are no longer broadcast and computing it stalls the job.
    """
    path = resolve_output_folder(df.sparkSession)
    df.write.parquet(path)
    _owned_tables.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def self_cleaning(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables.

    Only the folders created by ``materialize_as_table`` during the call are deleted.
    """

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        token = _owned_tables.set(intermediate_paths := [])
        try:
            df = build(*args, **kwargs)
        finally:
            _owned_tables.reset(token)
        result = materialize_as_table(df)
        spark = df.sparkSession
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, intermediate_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return wrapper
