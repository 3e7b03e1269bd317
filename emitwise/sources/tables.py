"""Raw table scans and the layered warehouse the pipelines write to.

A warehouse is a database in Spark's catalog, with one external Parquet table for each table
of a layer (``bronze``, ``silver``, ``gold``, ``staging``, ``core``, ``marts`` ...). Writes go
to new folders, and the catalog then points the table, or some of its partitions, to
them; files that were replaced stay on disk until somebody removes them.

The files lie under the folder the cluster names in ``spark.checkpoint.dir`` (shared storage
on a cluster), unless a caller passes its own. With a metastore, tables outlive the
application; with Spark's in-memory catalog they last as long as it runs.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scans a raw table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing layers to a machine-local
    folder would break on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running a pipeline")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` write under :func:`shared_dir`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under :func:`shared_dir` and reads it back.

    Its lineage ends there: later steps see one set of rows, and Spark knows their size when
    it chooses how to join them.
    """
    path = f"{shared_dir(df.sparkSession)}/emitwise-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """The layered tables of one project, with their files under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"emitwise_{hashlib.sha1(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    @classmethod
    def for_input(cls, spark: SparkSession, project: str, tables_dir: str) -> Warehouse:
        """The warehouse of ``project`` built from the raw tables in ``tables_dir``.

        The folder depends only on the project and the input location, so a
        rerun on the same input replaces the same tables.
        """
        src = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(src.rstrip("/")))
        digest = hashlib.sha1(src.encode()).hexdigest()[:10]
        return cls(spark, f"{shared_dir(spark)}/emitwise/{project}/{tag}-{digest}")

    def name(self, layer: str, table: str) -> str:
        """The table's name in the catalog."""
        return f"{self.database}.{layer}_{table}"

    def new_folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/{uuid.uuid4().hex}"

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: str | None = None) -> DataFrame:
        """Writes ``df``, makes it the table and reads it back; until it is written, the old table stays."""
        name, folder = self.name(layer, table), self.new_folder(layer, table)
        fresh = f"{name}_{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.format("parquet").option("path", folder).saveAsTable(fresh)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of an external table stay
        self.spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: str, values: Sequence[int | date | None]) -> DataFrame:
        """Makes ``df`` the content of the partitions with these ``values``; the files of all others stay as they are.

        Partitions change in ascending order, so after a stop midway the largest value is only there if all are.
        """
        name, folder = self.name(layer, table), self.new_folder(layer, table)
        df.write.partitionBy(partition_by).parquet(folder)
        filled = {row[0] for row in self.spark.read.schema(df.schema).parquet(folder).select(partition_by).distinct().collect()}
        for value in sorted(values, key=lambda v: (v is not None, v)):
            literal = "null" if value is None else f"'{value}'"
            partition = f"PARTITION ({partition_by} = {literal})"
            if value not in filled:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
                continue
            place = f"LOCATION '{folder}/{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}'"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} {place}")
            self.spark.sql(f"ALTER TABLE {name} {partition} SET {place}")
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Adds the rows of ``df`` to the table, column by column in order (``INSERT INTO``)."""
        df.write.insertInto(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def truncate(self, layer: str, table: str) -> DataFrame:
        """Empties the table and keeps its columns."""
        return self.replace(self.read(layer, table).limit(0), layer, table)

    def create_empty(self, schema: StructType | str, layer: str, table: str) -> DataFrame:
        """Creates or replaces an empty table with ``schema``."""
        return self.replace(self.spark.createDataFrame([], schema), layer, table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Registers ``df`` as a named temporary view and returns it."""
    df.createOrReplaceTempView(name)
    return df
