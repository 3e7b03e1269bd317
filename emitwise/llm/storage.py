"""Tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from emitwise.sources.tables import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(spark)}/emitwise-llm/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` and reads it back: its lineage ends there, and Spark knows its size.

    Joins with the result are broadcast only if the files are small enough for
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (``file:``, ``hdfs:``, ``s3:``, ``gs:`` or a plain path) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def text_runs(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null as empty) in lists of about ``most_bytes``, each with the index of its first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= most_bytes:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run
