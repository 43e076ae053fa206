"""Exact duplicates by Grace hash deduplication over complete texts.

Every scan task first collapses its own equal texts, so that a text held by a third of
all rows is shuffled once per task. Texts are then dealt out by a content hash, and each
task splits what it receives into spill files, again and again, until a part fits an
open-addressing table that compares whole texts. Documents learn their group's result
through a join on the SHA-256 of the text.
"""

from __future__ import annotations

import hashlib
import os
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shoplake.llm.tables import stored, text_session, without

#: Bytes of text in one table; more are split into spill files.
TABLE_BYTES = 64 << 20
#: Spill files of one level take four bits of the hash each.
FANOUT_BITS = 4
_HEADER = struct.Struct("<qqqQ")

Entry = tuple[int, bytes, int, int]  # hash, text, largest doc_id, rows


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs(doc_id, text)``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with
    the largest doc_id of a group stays. A row without doc_id counts in ``group_size`` but is
    never the one that stays, so a group of such rows only has a null ``keep_id``. A repeated
    row is returned as often as it occurs. Other columns of ``docs`` are ignored.
    """
    text_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fields = "content_hash long, text binary, keep_id long, group_size long"
    classes = (
        docs.mapInArrow(_collapse_scan, fields)
        .repartition("content_hash")
        .mapInArrow(_collapse_shuffled, "digest binary, keep_id long, group_size long")
    )
    return (
        docs.mapInArrow(_digests, "doc_id long, digest binary")
        .join(classes, "digest", "left")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text: the one with the largest doc_id, once if it is repeated.

    Rows without doc_id stay. Different texts may share a doc_id: each is judged by itself.
    """
    digest = "text_digest"
    while digest in (c.lower() for c in docs.columns):
        digest = f"_{digest}"
    groups = duplicate_groups(docs).where("doc_id is not null").select("doc_id", "kept", F.unhex("text_sha256").alias(digest))
    groups = stored(groups, "duplicates")
    row = ["doc_id", digest]
    repeated = groups.where("kept").groupBy(row).count().where("count > 1").select(row)
    schema = StructType([*docs.schema.fields, StructField(digest, BinaryType())])
    text_session(docs.sparkSession)
    marked = docs.mapInArrow(_with_digest(digest), schema)
    dropped = groups.where("not kept").select(row).union(repeated)
    single = without(marked, dropped, {c: marked[c] for c in row}).select(docs.columns)
    if repeated.isEmpty():
        return single
    return single.union(marked.join(repeated, row, "left_semi").dropDuplicates(row).select(docs.columns))


class ContentTable:
    """Open-addressing hash table of whole texts with the largest id and the count of each."""

    def __init__(self, slots: int = 1024):
        self.slots: list[int] = [-1] * slots
        self.entries: list[Entry] = []
        self.bytes = 0

    def add(self, key: int, text: bytes, doc_id: int, rows: int) -> None:
        mask = len(self.slots) - 1
        at = key & mask
        while (found := self.slots[at]) >= 0:
            entry = self.entries[found]
            if entry[0] == key and entry[1] == text:
                self.entries[found] = (key, entry[1], max(entry[2], doc_id), entry[3] + rows)
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append((key, text, doc_id, rows))
        self.bytes += len(text) + 200
        if 2 * len(self.entries) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for i, entry in enumerate(self.entries):
            at = entry[0] & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def grace_groups(records: Iterable[Entry], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Entry]:
    """One entry per distinct text of ``records``, in memory bounded by ``table_bytes`` and the longest text."""
    table = ContentTable()
    records = iter(records)
    for record in records:
        table.add(*record)
        if table.bytes > table_bytes and len(table.entries) > 1 and level < 64 // FANOUT_BITS:
            break
    else:
        yield from table.entries
        return
    with tempfile.TemporaryDirectory(prefix="texts-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(1 << FANOUT_BITS)]
        files = [open(p, "wb") for p in paths]
        try:
            held, table = table.entries, None
            for part in (held, records):
                for key, text, doc_id, rows in part:
                    # The low bits choose slots, so the files take the high ones.
                    file = files[key >> (64 - FANOUT_BITS * (level + 1)) & ((1 << FANOUT_BITS) - 1)]
                    file.write(_HEADER.pack(len(text), doc_id, rows, key))
                    file.write(text)
            del held
        finally:
            for file in files:
                file.close()
        for path in paths:
            yield from grace_groups(_read_spill(path), table_bytes, level + 1)
            os.remove(path)


def _read_spill(path: str) -> Iterator[Entry]:
    with open(path, "rb") as file:
        while header := file.read(_HEADER.size):
            size, doc_id, rows, key = _HEADER.unpack(header)
            yield key, file.read(size), doc_id, rows


#: Stands for a missing doc_id in tables; below every real one.
_NO_ID = -(1 << 63)


def _normalised(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.binary()):
        yield (text.as_py() or b"").lower()


def _entries_batch(entries: list[Entry]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "content_hash": pa.array([e[0] - (1 << 64) if e[0] >> 63 else e[0] for e in entries], pa.int64()),
            "text": pa.array([e[1] for e in entries], pa.binary()),
            "keep_id": pa.array([e[2] for e in entries], pa.int64()),
            "group_size": pa.array([e[3] for e in entries], pa.int64()),
        }
    )


def _collapse_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of a scan task; memory is bounded, so a rare text may come more than once."""
    table = ContentTable()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), _normalised(batch.column("text")), strict=True):
            table.add(xxhash.xxh3_64_intdigest(text), text, _NO_ID if doc_id is None else doc_id, 1)
        if table.bytes > TABLE_BYTES // 2:
            yield from _in_batches(table.entries)
            table = ContentTable()
    yield from _in_batches(table.entries)


def _in_batches(entries: list[Entry], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(entries), size):
        yield _entries_batch(entries[i : i + size])


def _collapse_shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[Entry]:
        for batch in batches:
            columns = [batch.column(c) for c in ("content_hash", "text", "keep_id", "group_size")]
            for i in range(batch.num_rows):
                key, text, doc_id, rows = (c[i].as_py() for c in columns)
                yield key % (1 << 64), text, doc_id, rows

    digests, keeps, sizes = [], [], []
    for _, text, doc_id, rows in grace_groups(records()):
        digests.append(hashlib.sha256(text).digest())
        keeps.append(None if doc_id == _NO_ID else doc_id)
        sizes.append(rows)
    yield pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()),
            "keep_id": pa.array(keeps, pa.int64()),
            "group_size": pa.array(sizes, pa.int64()),
        }
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": _text_digests(batch)})


def _with_digest(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, _text_digests(batch))

    return run


def _text_digests(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([hashlib.sha256(text).digest() for text in _normalised(batch.column("text"))], pa.binary())
