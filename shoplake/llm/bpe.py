"""BPE encoding with content-defined chunks, and decoding.

A rolling hash over the text cuts it into chunks, so a passage that many documents share
gives the same chunks wherever it stands. A chunk's inner words are encoded once and kept.
The words that a cut runs through are encoded anew from the joined text, over as many
chunks as it takes until both ends are blanks, where the ids agree with those of the whole
text.
"""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import wordhash
from shoplake.llm.tables import text_session

#: One byte in so many ends a chunk.
CHUNK_BYTES = 256
#: Bytes that decide where a chunk ends.
ROLLING_WINDOW = 16
#: Bytes that a worker's word and chunk caches take at most, per generation.
WORD_CACHE, CHUNK_CACHE = 52 << 20, 68 << 20

_SCATTER = wordhash.mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class RecentCache(dict):
    """A mapping from texts that computes missing values and forgets those not used for a while.

    Two generations of at most ``size`` bytes are kept. A text counts with the most that its
    characters and their ids can take; one that would fill over a thousandth of a generation
    is computed anew each time.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.used, self.old = make, size, 0, {}

    def __missing__(self, key):
        cost = 200 + 8 * len(key)
        if cost > self.size // 1000:
            return self.make(key)
        if self.used + cost > self.size:
            self.old = dict(self)
            self.clear()
            self.used = 0
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        self.used += cost
        return value


def cut_positions(data: np.ndarray) -> np.ndarray:
    """Positions after which chunks end: where the hash of the last bytes has its top bits clear.

    Only ASCII bytes end a chunk, so no character is cut.
    """
    value = _SCATTER[data]
    step, multiplier = 1, 0x9E3779B1
    while step < ROLLING_WINDOW:
        rolled = value.copy()
        rolled[step:] += value[:-step] * np.uint32(multiplier)
        value, step, multiplier = rolled, 2 * step, multiplier * multiplier & 0xFFFFFFFF
    return np.flatnonzero((value < (1 << 32) // CHUNK_BYTES) & (data < 128)) + 1


class ChunkEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does, reusing chunks.

    The tokenizer must treat blanks as boundaries that leave no trace in the ids; for any
    other one a ValueError is raised.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pair, single = self._encode("a b."), self._encode("a") + self._encode("b.")
        if pair != single or self._encode(" a ") != self._encode("a"):
            raise ValueError(f"{tokenizer_file}: blanks are part of its tokens, so texts cannot be cut at them")
        self.dtype = np.uint32
        self.letters = self._letter_pieces()
        self.words = RecentCache(self._encode_word, WORD_CACHE)
        self.chunks = RecentCache(self._encode_chunk, CHUNK_CACHE)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_pieces(self) -> dict[int, str]:
        """What normalisation and pre-tokenization make of each single letter up to U+00FF."""
        pieces = {}
        for letter in map(chr, range(256)):
            if unicodedata.category(letter)[0] == "L" and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
                split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
                if len(split) == 1:
                    pieces[ord(letter)] = split[0][0]
        return pieces

    def _encode_word(self, word: str) -> bytes:
        """Ids of a text without blanks. Plain letters go straight to the BPE model."""
        if word.isalpha() and all(ord(c) in self.letters for c in word):
            ids = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]
        else:
            ids = self._encode(word)
        return np.array(ids, dtype=self.dtype).tobytes()

    def _encode_blank_separated(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def _encode_chunk(self, chunk: str) -> tuple[int, bytes, int]:
        """The chunk's first and last blank, and the ids of what lies between; -1 without a blank."""
        first, last = chunk.find(" "), chunk.rfind(" ")
        return first, self._encode_blank_separated(chunk[first:last]) if last > first else b"", last

    def encode(self, chunks: list[str]) -> np.ndarray:
        """Ids of the text that ``chunks`` make up."""
        parts, join = [], ""
        for chunk in chunks:
            first, inner, last = self.chunks[chunk]
            if first < 0:
                join += chunk
                continue
            parts += (self._encode_blank_separated(join + chunk[:first]), inner)
            join = chunk[last + 1 :]
        parts.append(self._encode_blank_separated(join))
        return np.frombuffer(b"".join(parts), dtype=self.dtype)

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text of a string column; null counts as empty."""
        data, offsets = wordhash.text_bytes(column)
        for start, end in wordhash.blocks(offsets):
            text = data[offsets[start] : offsets[end]]
            cuts = cut_positions(text)
            bounds = offsets[start : end + 1] - offsets[start]
            at = np.searchsorted(cuts, bounds, side="right")
            raw = text.tobytes()
            for i in range(end - start):
                edges = [int(bounds[i]), *cuts[at[i] : at[i + 1]].tolist()]
                if edges[-1] != bounds[i + 1]:
                    edges.append(int(bounds[i + 1]))
                yield self.encode([raw[a:b].decode() for a, b in zip(edges, edges[1:], strict=False)])

    @functools.cached_property
    def tokens(self) -> list[str]:
        """The text that stands for each id when no decoder is set."""
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        return [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, as ``tokenizer.decode(ids, skip_special_tokens=False)`` gives it."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per worker process, whose caches serve all of its tasks."""
    return ChunkEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs(doc_id, text)``.

    ``tokenizer_file`` must exist on every executor. A null or empty text has no ids. Special
    tokens are not added; their names in a text are recognised as the tokenizer does. Repeated
    rows are returned as often as they occur, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file or default_tokenizer())
        for batch in batches:
            ids = [i.astype(np.int32) for i in encoder.encode_column(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return _with_ids(docs).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, text) for every row of ``encoded(doc_id, token_ids)``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file or default_tokenizer())
        for batch in batches:
            texts = [encoder.decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encode and decode every text, keep fingerprints only.

    The ids are hashed as decimal numbers joined by one space. Rows are treated as in
    :func:`encode_documents`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file or default_tokenizer())
        numbers = [str(i) for i in range(len(encoder.tokens))]
        for batch in batches:
            sizes, digests, decoded = [], [], []
            for ids in encoder.encode_column(batch.column("text")):
                ids = ids.tolist()
                sizes.append(len(ids))
                digests.append(_sha256(" ".join(map(numbers.__getitem__, ids))))
                decoded.append(_sha256(encoder.decode(ids)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _with_ids(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _with_ids(docs: DataFrame) -> DataFrame:
    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
