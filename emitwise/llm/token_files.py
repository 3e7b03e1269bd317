"""Token ids in binary files that give quick access to short documents.

Layout of a folder:

* ``ids-<run>-<part>.zst``: one zstandard frame for each document, one after another. A
  frame holds the document's ids as little-endian unsigned 32-bit integers, the end
  id last. All frames share one dictionary, which makes up for what little a short
  document offers for compression.
* ``dictionary-<hash>``: that dictionary, named after its SHA-256.
* ``index/``: a Parquet table with the file, offset and length of each frame, its
  number of ids, their place in the whole corpus and the dictionary's hash.

Documents stand in ascending order of their ids. Tasks write files under names that no
other attempt uses, and only files that the index names count, so a task that runs
again after a lost executor does no harm.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.llm.bpe import LibraryCodec, tokenizer_definition, worker_codec
from emitwise.llm.storage import new_folder, open_folder, text_runs
from emitwise.sources.tables import read_table

#: The dictionary is trained on the first characters of so many documents; all others only use it.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 10_000
DICTIONARY_BYTES = 64 * 1024
READ_BYTES = 4 << 20
INDEX = "part int, file string, doc_id long, start_in_part long, n_tokens long, offset long, length long, dictionary string"


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample picked by a hash of the ids."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(picked), "doc_id").select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    with worker_codec(definition, LibraryCodec) as own:
        arrays = [x + end_id.to_bytes(4, "little") for x in own.encode_all([r.text or "" for r in sample.collect()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small arrays: they serve as they are
        return b"".join(arrays)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encodes all texts (null as empty) into ``folder`` and returns the index table."""
    trained = train_dictionary(docs, definition, end_id)
    digest = hashlib.sha256(trained).hexdigest()
    system, path = open_folder(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/dictionary-{digest}") as file:
        file.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained))
        system, path = open_folder(folder)
        name = f"ids-{uuid.uuid4().hex}-{part:06d}.zst"
        out, offset, start = None, 0, 0
        with worker_codec(definition, LibraryCodec) as own:
            for batch in batches:
                for first, texts in text_runs(batch.column(1)):
                    out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                    rows = []
                    for ids in own.encode_all(texts):
                        ids += end_id.to_bytes(4, "little")
                        frame = press.compress(ids)
                        out.write(frame)
                        rows.append((start, len(ids) // 4, offset, len(frame)))
                        start += len(ids) // 4
                        offset += len(frame)
                    n = len(rows)
                    columns = [pa.array([part] * n, pa.int32()), pa.array([name] * n), batch.column(0).slice(first, n)]
                    columns += [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] + [pa.array([digest] * n)]
                    yield pa.record_batch(columns, [c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of ``folder`` with ``start``, the number of ids of all documents before each one."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # one row for each part file: small enough to broadcast at any size of the corpus
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


@lru_cache(maxsize=4)
def _reader(folder: str, digest: str) -> zstandard.ZstdDecompressor:
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/dictionary-{digest}") as file:
        held = file.read()
    if hashlib.sha256(held).hexdigest() != digest:
        raise ValueError(f"dictionary {digest} of {folder} is damaged")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))


def read_ids(folder: str, places: list[tuple[str, int, int, str]]) -> Iterator[bytes]:
    """The ids at each (file, offset, length, dictionary); neighbours in a file are read together."""
    system, path = open_folder(folder)
    i = 0
    while i < len(places):
        name, first, length, _ = places[i]
        j, end = i + 1, first + length
        while j < len(places) and places[j][:2] == (name, end) and end - first < READ_BYTES:
            end += places[j][2]
            j += 1
        with system.open_input_file(f"{path}/{name}") as file:
            held = file.read_at(end - first, first)
        for _, offset, length, digest in places[i:j]:
            yield _reader(folder, digest).decompress(held[offset - first : offset - first + length])
        i = j


def token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Reads every document of ``index`` from its file: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "dictionary")), strict=True))
            found = [(len(ids) // 4, zlib.crc32(ids)) for ids in read_ids(folder, places)]
            sizes, sums = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array(sizes), pa.array(sums)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return index.select("doc_id", "start", "file", "offset", "length", "dictionary").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, end id 2, and returns what the files hold."""
    folder = new_folder(spark, "token-files")
    index = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_definition(), end_id=2)
    return token_digests(index, folder)
