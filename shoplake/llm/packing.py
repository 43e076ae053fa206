"""Token ids packed into rows of fixed length by best-fit-decreasing.

Each scan task tokenizes its documents and packs them block by block: longest first, each
into the row with the least room that still takes it, which a segment tree over the rows'
room finds. Longer documents are split without loss. No data is shuffled.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bpe import RecentCache
from shoplake.llm.tables import text_session

#: Ids per row, and ids that are packed together (memory of a task).
CONTEXT_LENGTH, BLOCK_TOKENS = 2048, 4_000_000
#: Bytes that a worker's word cache takes at most, per generation.
WORD_CACHE = 80 << 20
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single blanks and line breaks between words.
_UNEVEN_SPACE = ["  ", "\n\n", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
SCHEMA = (
    "input_ids binary, position_ids binary, cumulative_lengths array<int>, "
    "segments array<struct<doc_id:long,first_token:long>>"
)


class RoomTree:
    """Segment tree over room sizes: which smallest size of at least ``n`` has an open row."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of the tightest row with room for ``needed``, if there is one."""
        at = self.leaves + needed
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of item numbers, none larger than ``capacity`` together; every size is from 1 to ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        row, room = tree.take(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > size:
            tree.put(row, room - size)
    return rows


class TextEncoder:
    """Byte-level BPE ids of texts, each followed by an end-of-text id; blank-separated words are kept."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.end_of_text = max(ranks.values()) + 1
        self.type_code = "H" if self.end_of_text < 1 << 16 else "I"
        self.dtype = np.dtype(self.type_code)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([self.end_of_text], self.dtype).tobytes()
        self.words = RecentCache(lambda word: self._encode(" " + word), WORD_CACHE)

    def _encode(self, text: str) -> bytes:
        return array(self.type_code, self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if text != text.strip() or any(space in text for space in _UNEVEN_SPACE):
            ids = self._encode(text)  # only a single blank between words always starts a new piece
        else:
            first, *others = text.split(" ")
            ids = self._encode(first) + b"".join(map(self.words.__getitem__, others))
        return np.frombuffer(ids + self.end, self.dtype)


@functools.lru_cache(maxsize=1)
def _encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(rank_file)


def pack_documents(
    docs: DataFrame, length: int = CONTEXT_LENGTH, rank_file: str | None = None, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Rows of ``length`` token ids that together hold every document of ``docs(doc_id, text)``.

    ``input_ids`` and ``position_ids`` are little-endian numbers (16 bits each for vocabularies and lengths
    below 65,536); together a table's rows form an id matrix. Positions start again at 0 in
    every segment, ``cumulative_lengths`` has the segments' bounds, and ``segments`` says which document and from
    which of its tokens each continues. Every document ends with the end-of-text id, which
    also fills the rest of a row. A null or empty text is that id alone. Repeated rows are
    packed as often as they occur; other columns are ignored. ``rank_file`` must exist on
    every executor and defaults to the byte-level vocabulary in TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        held: list[tuple[int | None, int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "")
                held += [(doc_id, i, ids[i : i + length]) for i in range(0, len(ids), length)]
                size += len(ids)
                if size >= block_tokens:
                    yield from _packed(held, length, encoder)
                    held, size = [], 0
        yield from _packed(held, length, encoder)

    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def _packed(
    pieces: list[tuple[int | None, int, np.ndarray]], length: int, encoder: TextEncoder, rows_together: int = 512
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(length, dtype="<u2" if length < 1 << 16 else "<u4")
    rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), length)
    for i in range(0, len(rows), rows_together):
        ids, places, bounds, segments = [], [], [], []
        for row in rows[i : i + rows_together]:
            own = [pieces[item] for item in row]
            sizes = [len(p[2]) for p in own]
            rest = length - sum(sizes)
            ids.append(b"".join([*(p[2].tobytes() for p in own), encoder.end * rest]))
            places.append(b"".join(positions[:n].tobytes() for n in [*sizes, rest]))
            bounds.append([0, *np.cumsum(sizes).tolist()])
            segments.append([{"doc_id": p[0], "first_token": p[1]} for p in own])
        yield pa.record_batch(
            {
                "input_ids": pa.array(ids, pa.binary()),
                "position_ids": pa.array(places, pa.binary()),
                "cumulative_lengths": pa.array(bounds, pa.list_(pa.int32())),
                "segments": pa.array(segments, pa.list_(pa.struct({"doc_id": pa.int64(), "first_token": pa.int64()}))),
            }
        )
