"""Benchmark passages in documents, found with a suffix automaton over the test items.

All items go into one automaton of word numbers. Training words stream through it, and the
longest match at every word shows which words belong to a passage of an item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import wordhash
from shoplake.llm.tables import row_key, text_session, without

#: Words of items in one automaton. More items are searched in further passes.
AUTOMATON_WORDS = 1_000_000
_PAIR_BITS = 22
#: The words that ``wordhash.ALPHANUMERIC`` marks, for finding their places in a text.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Generalised suffix automaton of items, each a sequence of word hashes."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.passages: dict[tuple[int, ...], set[str]] = defaultdict(set)
        pairs = []
        for item, hashes in items:
            if not len(hashes):
                continue
            words, size, last = hashes.tolist(), min(window, len(hashes)), 0
            for word in words:
                last = self._extend(last, word)
            for i in range(len(words) - size + 1):
                self.passages[tuple(words[i : i + size])].add(item)
            pairs.append(hashes)
        #: Lengths that a whole passage can have.
        self.sizes = sorted({len(p) for p in self.passages})
        self.gram = min(2, self.sizes[0]) if self.sizes else 0
        self.known = np.zeros(1 << _PAIR_BITS, dtype=bool)
        for hashes in pairs:
            self.known[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return wordhash.windows(hashes, self.gram) >> np.uint64(64 - _PAIR_BITS)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            reached = self.next[last][word]
            return reached if self.length[reached] == self.length[last] + 1 else self._split(last, word, reached)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            reached = self.next[last][word]
            direct = self.length[reached] == self.length[last] + 1
            self.link[new] = reached if direct else self._split(last, word, reached)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, reached: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[reached]))
        self.link[copy], self.link[reached] = self.link[reached], copy
        while last >= 0 and self.next[last].get(word) == reached:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def longest_matches(self, words: list[int]) -> Iterator[int]:
        """For each word, how many words up to it stand in some item in the same order."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield matched

    def passages_in(self, hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words of a text lie in a passage, and the items of those passages."""
        hit, items = np.zeros(len(hashes), dtype=bool), set()
        words = hashes.tolist()
        for i, matched in enumerate(self.longest_matches(words)):
            for size in self.sizes:
                if size > matched:
                    break
                if found := self.passages.get(tuple(words[i - size + 1 : i + 1])):
                    hit[i - size + 1 : i + 1] = True
                    items |= found
        return hit, items

    def candidates(self, words: wordhash.Words) -> dict[int, list[tuple[int, int]]]:
        """Ranges of words, by text, in which every pair of neighbours occurs in an item."""
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        if not self.sizes or len(words.hashes) < self.gram:
            return found
        known = self.known[self._slots(words.hashes)]
        if self.gram == 2:
            across = words.first[1:-1]
            known[across[(across > 0) & (across <= len(known))] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + self.gram - 1
        long_enough = ends - starts >= self.sizes[0]
        starts, ends = starts[long_enough], ends[long_enough]
        rows = np.searchsorted(words.first, starts, side="right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
            while start < end:  # single words run on from one text into the next
                stop = min(end, int(words.first[row + 1]))
                if stop > start:
                    found[row].append((start, stop))
                start, row = max(start, stop), row + 1
        return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, spans) for every row of ``docs(doc_id, text)``.

    A passage is ``window`` consecutive words of an item of ``items(item_id, text)``, or the whole
    of a shorter one. ``n_hit`` counts the words inside any occurrence of a passage, ``item_ids``
    are the items concerned, sorted as text, and ``spans`` the ranges of words. Words are runs of ASCII letters and
    digits and of non-ASCII characters, with A-Z lower-cased. Null texts have no words. Items
    with equal ids count as one; a null id counts as the text ``null``. Repeated rows are
    returned as often as they occur, and other columns are ignored.
    """
    return _matches(docs, items, window, {})


def _matches(docs: DataFrame, items: DataFrame, window: int, passed_on: dict[str, str]) -> DataFrame:
    """The result of :func:`contamination`, with ``text`` or ``text_key`` as ``passed_on`` (name to type)."""
    spark = text_session(docs.sparkSession).sparkContext
    results = "doc_id long, n_words long, item_ids array<string>, spans array<struct<first:long,last:long>>"
    found = docs.select(
        *(value.alias(name) for name, value in row_key(docs).items()),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
    )
    automata = [spark.broadcast(automaton) for automaton in item_automata(items, window)]
    between = {"text": "string"} | passed_on
    for i, automaton in enumerate(automata, 1):
        columns = passed_on if i == len(automata) else between
        fields = ", ".join([results, *(f"{name} {kind}" for name, kind in columns.items())])
        found = found.mapInArrow(_search(automaton, list(columns)), fields)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.array_sort("item_ids").alias("item_ids"), "spans", *passed_on
    )


def item_automata(items: DataFrame, window: int, most_words: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that together hold all items, each of at most ``most_words`` words or one item; one at least."""
    held: list[tuple[str, np.ndarray]] = []
    size = n_built = 0
    for row in items.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        words = next(wordhash.words(pa.array([row["text"]], pa.string()), wordhash.ALPHANUMERIC)).hashes
        if held and size + len(words) > most_words:
            yield ItemAutomaton(held, window)
            held, size, n_built = [], 0, n_built + 1
        held.append((row["id"] if row["id"] is not None else "null", words))
        size += len(words)
    if held or not n_built:
        yield ItemAutomaton(held, window)


def _search(shared, passed_on: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            sizes: list[int] = []
            ids, spans = batch.column("item_ids").to_pylist(), batch.column("spans").to_pylist()
            for words in wordhash.words(batch.column("text"), wordhash.ALPHANUMERIC):
                sizes += np.diff(words.first).tolist()
                for row, ranges in automaton.candidates(words).items():
                    first = int(words.first[row])
                    hit, items = np.zeros(int(words.first[row + 1]) - first + 2, dtype=bool), set()
                    for start, end in ranges:
                        own, found = automaton.passages_in(words.hashes[start:end])
                        hit[start - first + 1 : end - first + 1] |= own
                        items |= found
                    if items:
                        at = words.row + row
                        for span in spans[at]:
                            hit[span["first"] + 1 : span["last"] + 2] = True
                        edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
                        spans[at] = [{"first": a, "last": b - 1} for a, b in edges.tolist()]
                        ids[at] = list(items.union(ids[at]))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))),
                    *(batch.column(c) for c in passed_on),
                ],
                names=["doc_id", "n_words", "item_ids", "spans", *passed_on],
            )

    return run


def is_contaminated(least_percent: int = 5) -> F.Column:
    """True for a result row of :func:`contamination` with at least this share of its words in passages."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the documents that hold too much of the items; rows without doc_id stay.

    Rows that share a doc_id are told apart by their texts.
    """
    found = _matches(docs, items, window, {"text_key": "long"})
    return without(docs, found.where(is_contaminated()), row_key(docs))


def cut_passages(docs: DataFrame, items: DataFrame, window: int = 13, longest: int = 50, least_percent: int = 5) -> DataFrame:
    """(doc_id, text) for every row of ``docs``, with long or frequent passages of the items cut out.

    A span of more than ``longest`` words goes from any text. Where passages make up
    ``least_percent`` per cent of a text's words or more, all of them go. Everything else,
    white space and punctuation around a cut included, stays as it is; null stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    places = [m.span() for m in _WORD.finditer(texts[i])]
                    for span in reversed(spans):
                        start, end = places[span["first"]][0], places[span["last"]][1]
                        texts[i] = texts[i][:start] + texts[i][end:]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    long_ones = F.filter("spans", lambda s: s["last"] - s["first"] >= longest)
    found = _matches(docs, items, window, {"text": "string"}).select(
        "doc_id", "text", F.when(is_contaminated(least_percent), F.col("spans")).otherwise(long_ones).alias("spans")
    )
    return found.mapInArrow(cut, "doc_id long, text string")
