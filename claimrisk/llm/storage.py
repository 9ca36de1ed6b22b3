"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimrisk.sources.tables import work_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a reread of the written files, not a recomputation.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete a table that ``saved`` wrote, once nothing reads it any more."""
    spark = df.sparkSession
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    own = f"{work_dir(spark)}/llm/".split(":", 1)[-1].replace("//", "/")
    for folder in folders:
        if own in folder.replace("//", "/"):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def schema_of(df: DataFrame, column: str, rest: str) -> T.StructType:
    """The schema of ``column`` under the name ``id``, whatever its type, followed by ``rest``."""
    return T.StructType([T.StructField("id", df.schema[column].dataType), *T.StructType.fromDDL(rest).fields])
