"""Aligning the tokens that two tokenizers make of the same texts.

Tokens are byte ranges, and tokens of the two sides that share bytes belong together. Every
token points to the farthest-reaching token that it shares bytes with. Doubling these
pointers (each token takes over its target's target) leads all tokens of a group to the
group's last token in a few vectorised steps. No token reaches over a single blank between two
words, so each different word of a block of texts is tokenized and aligned once.

Tokens of the two sides that end at the same byte are linked. One of the two texts is then
an ending of the other, so the number of different linked id pairs is bounded by the
vocabularies' total length, whatever the size of the corpus: their counts fit every task.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.packing import SPLIT_PATTERN
from shoplake.llm.tables import stored, text_session

#: Characters of text that are aligned together (memory of a task); a longer text makes a larger block.
BLOCK_CHARS = 4 << 20
#: How the piece vocabulary writes a blank.
BLANK = "\u2581"
#: White space other than single characters between two words, and the blanks that always part tokens.
_UNEVEN_SPACE, _WORD_BORDER = re.compile(r"\s\s|\A\s|\s\Z"), re.compile(r"(?<=\S) (?=\S)")
#: Pieces that are tokenized in one go.
PIECES_TOGETHER = 200
GROUPS_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
LINKS_SCHEMA = "doc_id long, n_a long, n_b long, groups_sha256 string, links array<long>"


class ByteTokenizer:
    """A byte-level BPE vocabulary file; names of special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _byte_letters()
        ids = model["vocab"]
        merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != list(range(256, 256 + len(merged))):
            raise ValueError(f"{path}: the order of merges is not that of the ids")
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in ids.items() if i < 256 + len(merged)}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.encoding = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a blank and the text, for each text."""
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentencepiece model file, which puts a blank before every text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError(f"{path}: it has pieces that reach from one word into the next")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a blank and the text, for each text."""
        return self.model.encode(texts, num_threads=1)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered on from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Side:
    """One tokenizer's tokens of consecutive texts: ids, which ones end a group, and where each text begins."""

    ids: np.ndarray
    closes: np.ndarray
    first: np.ndarray

    def of(self, texts: np.ndarray) -> Side:
        """The tokens of the numbered texts, one after the other."""
        sizes = np.diff(self.first)[texts]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.first[texts] - first[:-1], sizes) + np.arange(first[-1])
        return Side(self.ids[at], self.closes[at], first)


@dataclass
class Block:
    """Consecutive texts as numbers of aligned pieces: text ``i`` has ``pieces[first[i]:first[i + 1]]``."""

    a: Side
    b: Side
    pieces: np.ndarray
    first: np.ndarray

    def sides(self) -> tuple[Side, Side]:
        """Both sides' tokens by text."""
        sides = self.a.of(self.pieces), self.b.of(self.pieces)
        return tuple(Side(side.ids, side.closes, side.first[self.first]) for side in sides)


class Aligner:
    """Tokenizes texts both ways and groups the tokens."""

    def __init__(self, a_file: str, b_file: str):
        self.tokenizers = ByteTokenizer(a_file), PieceTokenizer(b_file)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.tokenizers]

    def blocks(self, column: pa.Array) -> Iterator[Block]:
        """Alignments of all texts of a string column, in row order."""
        held, size = [], 0
        for text in column:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= BLOCK_CHARS:
                yield self.align(held)
                held, size = [], 0
        if held:
            yield self.align(held)

    def align(self, texts: list[str]) -> Block:
        numbers: dict[str, int] = {}
        pieces, first = [], [0]
        for text in texts:
            if text:
                own = _WORD_BORDER.split(text) if _UNEVEN_SPACE.search(text) else text.split(" ")
                pieces += [numbers.setdefault(piece, len(numbers)) for piece in own]
            first.append(len(pieces))
        a, b, lost = self._tokenize(list(numbers))
        pieces, first = np.array(pieces, np.int64), np.array(first)
        if lost.any():  # a text with such a piece has no tokens at all
            whole = np.diff(np.concatenate([[0], np.cumsum(lost[pieces])])[first]) == 0
            sizes = np.diff(first)
            pieces = pieces[np.repeat(whole, sizes)]
            first = np.concatenate([[0], np.cumsum(np.where(whole, sizes, 0))])
        return Block(a, b, pieces, first)

    def _tokenize(self, pieces: list[str]) -> tuple[Side, Side, np.ndarray]:
        """Both sides' tokens of every piece, and which pieces a tokenizer does not give back byte for byte."""
        *encoded, lost = self._encode(pieces, PIECES_TOGETHER)
        lost = np.array(lost, bool)
        borders = np.cumsum([0, *(len(piece.encode()) + 1 for piece in pieces)] * np.append(True, ~lost))
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in encoded]
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, ids, strict=True)]
        last = last_tokens(*ends)
        groups = last[: len(ids[0])], last[len(ids[0]) :]
        a, b = (
            Side(own, np.diff(group, append=-1) != 0, np.searchsorted(end, borders, side="right"))
            for own, group, end in zip(ids, groups, ends, strict=True)
        )
        return a, b, lost

    def _encode(self, pieces: list[str], together: int) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of all pieces on both sides, encoded several at a time, and which pieces have none."""
        a, b, lost = [], [], []
        runs = list(_runs(pieces, together))
        texts = [" ".join(run) for run in runs]
        for run, text, own_a, own_b in zip(runs, texts, *(t.encode(texts) for t in self.tokenizers), strict=True):
            found = [own_a], [own_b], [False] * len(run)
            whole = b" " + text.encode()
            if any(b"".join([t.tokens[i] for i in own]) != whole for t, own in zip(self.tokenizers, (own_a, own_b), strict=True)):
                found = self._encode(run, 1) if len(run) > 1 else ([], [], [True])
            for column, own in zip((a, b, lost), found, strict=True):
                column += own
        return a, b, lost


def _runs(pieces: list[str], together: int) -> Iterator[list[str]]:
    """``pieces`` in lists that may be joined by blanks without changing their tokens."""
    run: list[str] = []
    for piece in pieces:
        if run and (len(run) == together or piece[0].isspace() or run[-1][-1].isspace()):
            yield run
            run = []
        run.append(piece)
    if run:
        yield run


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token (first those of a, then those of b), the last token of its group.

    Both sides cover the same bytes without gaps, and are given by the tokens' ascending ends.
    Where both end together, the one of b counts as the last.
    """
    n = len(a_ends)
    a_target = n + np.searchsorted(b_ends, a_ends)  # the b token over a's last byte reaches at least as far
    b_target = np.searchsorted(a_ends, b_ends)
    farther = a_ends[b_target] > b_ends if n else np.zeros(0, bool)
    target = np.concatenate([a_target, np.where(farther, b_target, n + np.arange(len(b_ends)))])
    while True:
        doubled = target[target]
        if np.array_equal(doubled, target):
            return target
        target = doubled


@functools.lru_cache(maxsize=1)
def _aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(a_file, b_file)


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_documents(docs: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """The token groups of every row of ``docs(doc_id, text)``.

    ``a_ids`` and ``b_ids`` are the two tokenizers' ids of a blank and the text; group ``i``
    ends before ``a_ids[a_ends[i]]`` and ``b_ids[b_ends[i]]``. Null and empty texts, and those
    that a tokenizer does not give back byte for byte, have no tokens. Repeated rows are
    returned as often as they occur; other columns are ignored. The files must exist on every
    executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*(tokenizers or default_tokenizers()))
        for batch in batches:
            columns: dict[str, list[np.ndarray]] = {name: [] for name in ("a_ids", "b_ids", "a_ends", "b_ends")}
            for block in aligner.blocks(batch.column("text")):
                for name, side in zip("ab", block.sides(), strict=True):
                    columns[f"{name}_ids"] += np.split(side.ids.astype(np.int32), side.first[1:-1])
                    closes = np.split(side.closes, side.first[1:-1])
                    columns[f"{name}_ends"] += [(np.flatnonzero(own) + 1).astype(np.int32) for own in closes]
            arrays = [pa.array(column, pa.list_(pa.int32())) for column in columns.values()]
            yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", *columns])

    return _with_ids(docs).mapInArrow(run, GROUPS_SCHEMA)


def alignment_links(docs: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: token counts, a digest of the groups, and the linked id pairs.

    A link is ``a_id * 2**32 + b_id``. The digest is taken of the groups written as
    ``a1,a2|b1;a3|b2,b3``; without tokens it is empty. Rows are treated as in
    :func:`align_documents`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*(tokenizers or default_tokenizers()))
        numbers = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, aligner.sizes)))]
        for batch in batches:
            n_a, n_b, digests, links = [], [], [], []
            for block in aligner.blocks(batch.column("text")):
                a, b = block.sides()
                n_a += np.diff(a.first).tolist()
                n_b += np.diff(b.first).tolist()
                pairs = (a.ids[a.closes] << 32) + b.ids[b.closes]
                links += np.split(pairs, np.concatenate([[0], np.cumsum(b.closes)])[b.first[1:-1]])
                written = _written(block.a, block.b, numbers)
                for start, end in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
                    text = "".join([written[i] for i in block.pieces[start:end].tolist()])[:-1]
                    digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()),
                    "groups_sha256": pa.array(digests, pa.string()),
                    "links": pa.array(links, pa.list_(pa.int64())),
                }
            )

    return _with_ids(docs).mapInArrow(run, LINKS_SCHEMA)


def _written(a: Side, b: Side, numbers: list[str]) -> list[str]:
    """The groups of every piece as ``a1,a2|b1;a3|b2,b3;``. ``numbers`` has all ids followed by each mark of ``,|;``."""
    size = len(numbers) // 3
    which = np.concatenate([side.ids + size * mark * side.closes for mark, side in enumerate((a, b), 1)])
    groups = [np.cumsum(side.closes) - side.closes for side in (a, b)]
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    tokens = [numbers[i] for i in which[order].tolist()]
    first = (a.first + b.first).tolist()
    return ["".join(tokens[start:end]) for start, end in zip(first[:-1], first[1:], strict=True)]


def pair_counts(links: DataFrame) -> DataFrame:
    """(a_id, b_id, n, best): how many links join each id pair, and whether no other pair of its b_id has more."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    split = counts.select(F.shiftright("link", 32).cast("int").alias("a_id"), F.expr("int(link & 4294967295)").alias("b_id"), "n")
    highest = split.groupBy("b_id").agg(F.max("n").alias("highest"))
    return split.join(highest, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment_summary(docs: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: counts of tokens, groups and links, and how common the links are in all of ``docs``.

    ``n_best`` counts the links that are their b token's most frequent one (ties included) and
    ``count_sum`` adds up the links' frequencies. Rows are treated as in :func:`align_documents`.
    """
    links = stored(alignment_links(docs, tokenizers), "token-links")
    table = pair_counts(links).toArrow()  # at most one row for each ending of a token (see above)
    keys = (table["a_id"].to_numpy().astype(np.int64) << 32) + table["b_id"].to_numpy()
    order = np.argsort(keys)
    known = docs.sparkSession.sparkContext.broadcast(
        (keys[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = known.value
        for batch in batches:
            column = batch.column("links")
            at = np.searchsorted(keys, column.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(values[at])])[ends] for values in (counts, best)]
            yield pa.record_batch(
                [*batch.columns[:3], *(pa.array(np.diff(s), pa.int64()) for s in (ends, ends, sums[1], sums[0])), batch.column(3)],
                [*batch.schema.names[:3], "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return links.mapInArrow(
        run,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def _with_ids(docs: DataFrame) -> DataFrame:
    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
