"""WARC archives: writing pages, and reading archives back in parallel.

Records are written as WARC 1.1. A payload that an earlier record holds already becomes a
revisit record, which names that record and has the payload's digest and length but
not its bytes.

An archive has no index, and the text that starts a record may also stand inside a
payload. So a reader that starts in the middle of a file only finds candidates. Each
task follows its candidates from record to successor up to the end of its section;
pointer jumping from the start of the file then shows at which candidate the chain of
true records enters each section. Everything else is payload.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm.storage import new_folder, open_folder, write_and_read
from emitwise.sources.tables import read_table

MAGIC = b"WARC/1.1\r\n"
HEAD_BYTES = 16 * 1024
SECTION_BYTES = 4 << 20
LEAST_REVISIT_BYTES = 100
DATE = "2025-01-01T00:00:00Z"


def first_copies(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the smallest page with the same payload, null if it is the page itself.

    Payloads below :data:`LEAST_REVISIT_BYTES` are never shared. ``html`` becomes ``payload``, null as empty.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sizes = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = sizes.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = write_and_read(shared.where("n > 1").select("digest", "first"), "warc-copies")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(shared, "digest", "left").select("page_id", "payload", "digest", refers_to.alias("refers_to"))


def record(page_id: int, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record, with the two line ends that close it. A page without an id gets a record id without a number."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    kind = "response" if refers_to is None else "revisit"
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return MAGIC + "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (as :func:`first_copies` gives them), one archive for each task, and returns ``file`` and ``bytes``.

    Only archives in that table count; what a lost task leaves behind has a name of its own.
    """
    system, path = open_folder(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, size = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc", None, 0
        system, path = open_folder(folder)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, payload, digest, refers_to = (v.as_py() for v in row)
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, payload.encode(), digest, refers_to)
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pa.record_batch([pa.array([name]), pa.array([size], pa.int64())], ["file", "bytes"])

    written = pages.select("page_id", "payload", "digest", "refers_to").mapInArrow(write, "file string, bytes long")
    return write_and_read(written, "warc-files")


def _fields(head: bytes) -> dict[str, str]:
    """The header fields of a record, by name in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}


def _more(file: pa.NativeFile, name: str, offset: int, length: int) -> bytes:
    """The bytes after those read so far; an error at the end of the file, where a header cannot go on."""
    more = file.read_at(length, offset)
    if not more:
        raise ValueError(f"{name} ends within a record")
    return more


def candidates(data: bytes, start: int, end: int) -> list[tuple[int, int]] | None:
    """Offset and successor of everything in ``start`` to ``end`` that looks like a record.

    ``data`` begins at ``start``. None if it stops within a header, so that more of the file is needed.
    """
    found = []
    for match in re.finditer(re.escape(MAGIC), data):
        at = match.start()
        if start + at >= end:
            break
        close = data.find(b"\r\n\r\n", at)
        if close < 0:
            return None
        length = _fields(data[at:close]).get("content-length", "")
        if re.fullmatch("[0-9]{1,15}", length):
            found.append((start + at, start + close + 4 + int(length) + 4))
    return found


def leave_section(chain: list[tuple[int, int]], end: int) -> list[tuple[int, int]]:
    """For each candidate, the first successor beyond the section; candidates whose chain breaks before are dropped."""
    offsets = [at for at, _ in chain]
    exits: list[int | None] = [None] * len(chain)
    for i in range(len(chain) - 1, -1, -1):
        successor = chain[i][1]
        if successor >= end:
            exits[i] = successor
        elif (j := bisect_left(offsets, successor)) < len(offsets) and offsets[j] == successor:
            exits[i] = exits[j]
    return [(at, leaves) for at, leaves in zip(offsets, exits, strict=True) if leaves is not None]


def record_entries(files: DataFrame, folder: str) -> DataFrame:
    """Where the chain of true records first enters each section: ``file``, ``offset``, ``end`` (of the section), ``bytes``.

    Raises ValueError if a chain does not end exactly where its file does.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                end = min(size, start + SECTION_BYTES)
                with system.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(end - start + HEAD_BYTES, start)
                    while (found := candidates(data, start, end)) is None:
                        data += _more(file, name, start + len(data), len(data))
                links = leave_section(found, end)
                columns = [pa.array([name] * len(links), pa.string()), *(pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))]
                yield pa.record_batch(columns, ["file", "offset", "next"])

    largest = files.agg(F.max("bytes")).first()[0] or 0
    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(SECTION_BYTES).cast("long"))
    sections = files.where("bytes > 0").select("file", "bytes", F.explode(starts).alias("start"))
    reached = files.where("bytes > 0").select("file", F.lit(0).cast("long").alias("offset"))
    if largest > SECTION_BYTES:
        jumps = write_and_read(sections.repartition("file", "start").mapInArrow(look, "file string, offset long, next long"), "warc-links")
        for _ in range(math.ceil(math.log2(math.ceil(largest / SECTION_BYTES) + 1))):  # the end of the file is one jump further
            # the records reached so far and those as many sections further on
            further = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
            reached = write_and_read(reached.union(further).distinct(), "warc-reached")
            then = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
            jumps = write_and_read(jumps.join(then, ["file", "next"]).select("file", "offset", F.col("after").alias("next")), "warc-links")
        broken = files.where("bytes > 0").join(reached.withColumnRenamed("offset", "bytes"), ["file", "bytes"], "left_anti").first()
        if broken:
            raise ValueError(f"the records of {broken.file} do not lead to its end")
    end = F.least((F.floor(F.col("offset") / SECTION_BYTES) + 1) * SECTION_BYTES, F.col("bytes"))
    return reached.join(files, "file").where("offset < bytes").select("file", "offset", end.cast("long").alias("end"), "bytes")


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """All records of the archives ``files`` (``file``, ``bytes``) in ``folder``.

    Columns: ``page_id``, ``record_type``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` (computed from the payload; for revisits as recorded), ``refers_to``.
    A payload that does not match its recorded digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, offset, end, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                with system.open_input_file(f"{path}/{name}") as file:
                    data, base = file.read_at(end - offset + HEAD_BYTES, offset), offset
                    while offset < end:
                        while (close := data.find(b"\r\n\r\n", offset - base)) < 0:
                            data += _more(file, name, base + len(data), len(data))
                        fields = _fields(data[offset - base : close])
                        start, length = base + close + 4, int(fields["content-length"])
                        if start + length > base + len(data):
                            block = file.read_at(length, start)
                        else:
                            block = data[start - base : start - base + length]
                        rows.append(_row(fields, block))
                        offset = start + length + 4
                if offset > size:
                    raise ValueError(f"{name} ends within a record")
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["page_id", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
    schema = "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    return record_entries(files, folder).repartition("file", "offset").mapInArrow(read, schema)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    def number(name: str) -> int | None:
        found = re.search(r"-?\d+", fields.get(name, ""))
        return int(found[0]) if found else None

    http, _, payload = block.partition(b"\r\n\r\n")
    recorded = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "revisit":
        return number("warc-record-id"), "revisit", None, int(_fields(http)["content-length"]), recorded, number("warc-refers-to")
    digest = hashlib.sha256(payload).hexdigest()
    if digest != recorded:
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    return number("warc-record-id"), "response", payload, len(payload), digest, None


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as archives and returns what the records read back from them say."""
    folder = new_folder(spark, "warc")
    files = write_warc(first_copies(read_table(spark, tables_dir, "pages")), folder)
    return read_warc(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
