"""Language identification with a bit-sliced Bloom filter of character n-grams.

One lookup returns the languages an n-gram is typical of, as a bit mask. A text's counts
per language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import wordhash
from shoplake.llm.tables import row_key, stored, text_session, without

UNDETERMINED = "und"
#: Labelled documents of each language that the filter is fitted on, about; a hash of doc_id picks them.
TRAINING_DOCUMENTS = 20_000
#: Bits of a slot number, and slots that every n-gram sets.
SLOT_BITS, SLOTS_PER_GRAM = 20, 3
#: An n-gram is typical of a language if it is at least this share as frequent there as in its best language.
TYPICAL_SHARE = 0.5
#: An n-gram of a language counts if it occurs this often in the training texts, or makes up this share of
#: them, so that a language with little text is learned as well.
LEAST_COUNT, LEAST_SHARE = 5, 1 / 20_000
#: Slots of a plane that one Spark group fills.
PART_BITS = 16

#: Bytes as n-grams see them: ASCII letters in lower case, other bytes of ASCII as a blank.
_FOLDED = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageFilter:
    """``planes[i][slot]`` holds a slot's bits of languages 8i to 8i+7."""

    languages: list[str]
    planes: list[np.ndarray]
    false_positive: np.ndarray

    def counts(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Estimated n-grams typical of each language, for texts that start at ``bounds[:-1]``."""
        found = np.zeros((len(bounds) - 1, len(self.languages)))
        slots = [_slot(grams, k) for k in range(SLOTS_PER_GRAM)]
        for p, plane in enumerate(self.planes):
            mask = plane[slots[0]]
            for slot in slots[1:]:
                mask &= plane[slot]
            for bit in range(min(8, len(self.languages) - 8 * p)):
                sums = np.concatenate([[0], np.cumsum(mask >> bit & 1, dtype=np.int64)])
                found[:, 8 * p + bit] = sums[bounds[1:]] - sums[bounds[:-1]]
        rate = self.false_positive
        return np.maximum(0, (found - np.diff(bounds)[:, None] * rate) / (1 - rate))


def _slot(grams: np.ndarray, k: int) -> np.ndarray:
    multiplier = np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[k])
    return (grams * multiplier) >> np.uint32(32 - SLOT_BITS)


def _grams(text: np.ndarray) -> np.ndarray:
    """Every run of four bytes, as a number; the last three positions are padded with blanks."""
    folded = _FOLDED[np.concatenate([text, np.full(3, 32, np.uint8)])]
    n = len(text)
    return folded[:n] << 24 | folded[1 : n + 1] << 16 | folded[2 : n + 2] << 8 | folded[3 : n + 3]


def fit_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageFilter:
    """Fit the filter on ``labelled(doc_id, text, lang)``; rows with a null text or language are ignored.

    A language with up to ``max_documents`` rows is learned from all of them, however many others have.
    """
    labelled = labelled.where("lang is not null and text is not null")
    # One row per language; only those with too many documents are sampled.
    sizes = labelled.groupBy("lang").count().where(F.col("count") > max_documents).collect()
    if sizes:
        buckets = 1 << 40
        limits = F.create_map(*(F.lit(v) for r in sizes for v in (r["lang"], buckets * max_documents // r["count"])))
        limit = F.coalesce(F.try_element_at(limits, F.col("lang")), F.lit(buckets))
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in dict.fromkeys(languages):
                own = batch.column("text").filter(pa.array(languages == lang))
                data, offsets = wordhash.text_bytes(own)
                grams, n = np.unique(_grams(data[offsets[0] : offsets[-1]]), return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(n), pa.string()), "gram": grams.astype(np.int64), "n": n}
                )

    counts = stored(
        labelled.select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("gram", "lang")
        .agg(F.sum("n").alias("n")),
        "language-ngrams",
    )
    # One row per language.
    totals = [tuple(r) for r in counts.groupBy("lang").agg(F.sum("n")).collect()]
    totals.sort(key=lambda row: (-row[1], row[0]))
    numbered = [(lang, total, number) for number, (lang, total) in enumerate(totals)]
    languages = labelled.sparkSession.createDataFrame(numbered, "lang string, total long, number long")
    share = F.col("n") / F.col("total")
    typical = (
        counts.join(F.broadcast(languages), "lang")
        .where((F.col("n") >= LEAST_COUNT) | (share >= LEAST_SHARE))
        .select("gram", "number", share.alias("share"), F.max(share).over(Window.partitionBy("gram")).alias("best"))
        .where(F.col("share") >= TYPICAL_SHARE * F.col("best"))
    )
    planes = _planes(typical, len(totals))
    filled = [(planes[i // 8] >> (i % 8) & 1).mean() for i in range(len(totals))]
    return LanguageFilter([lang for lang, _ in totals], planes, np.array(filled) ** SLOTS_PER_GRAM)


def _planes(typical: DataFrame, n_languages: int) -> list[np.ndarray]:
    """The filter's bit planes for ``typical(gram, number)``; only the finished bits reach the driver."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, numbers = batch.column("gram").to_numpy().astype(np.uint32), batch.column("number").to_numpy()
            for k in range(SLOTS_PER_GRAM):
                slot = _slot(grams, k).astype(np.int64)
                yield pa.record_batch([numbers // 8, slot, 1 << numbers % 8], names=["plane", "slot", "bits"])

    def pack(group: pa.Table) -> pa.Table:
        slot = group.column("slot").to_numpy()
        bits = np.zeros(1 << PART_BITS, np.uint8)
        bits[slot & (1 << PART_BITS) - 1] = group.column("bits").to_numpy()
        first = slot[0] >> PART_BITS << PART_BITS
        return pa.table({"plane": group.column("plane")[:1], "first": [first], "bits": pa.array([bits.tobytes()], pa.binary())})

    parts = (
        typical.select("gram", "number")
        .mapInArrow(slots, "plane long, slot long, bits long")
        .groupBy("plane", "slot")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("plane", F.shiftright("slot", PART_BITS))
        .applyInArrow(pack, "plane long, first long, bits binary")
    )
    planes = [np.zeros(1 << SLOT_BITS, np.uint8) for _ in range(-(-n_languages // 8))]
    for plane, first, bits in parts.collect():
        planes[plane][first : first + len(bits)] = np.frombuffer(bits, np.uint8)
    return planes


def predict_languages(docs: DataFrame, model: LanguageFilter, keyed: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score, has_letter) for every row of ``docs(doc_id, text)``.

    ``score`` is the winner's share of all languages' estimated n-grams. Ties, and texts whose
    n-grams are typical of no language, go to the language with most training text. A text
    that is null or has no letter, and every text when nothing was learned, is ``und`` with
    score 0; ``has_letter`` tells the two cases apart. Other columns are ignored and repeated
    rows are returned as often as they occur. With ``keyed``, ``text_key`` tells texts that share a doc_id apart.
    """
    text_session(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            column = batch.column("text")
            data, offsets = wordhash.text_bytes(column)
            names, scores, letter = [], [], []
            for start, end in wordhash.blocks(offsets):
                text = data[offsets[start] : offsets[end]]
                bounds = offsets[start : end + 1] - offsets[start]
                counts = model.counts(_grams(text), bounds) if model.languages else np.zeros((end - start, 1))
                letters = np.concatenate([[0], np.cumsum((_FOLDED[text] > 32) & (text < 128))])
                has_letter = letters[bounds[1:]] > letters[bounds[:-1]]
                for i in np.flatnonzero(~has_letter & (np.diff(bounds) > 0)).tolist():
                    has_letter[i] = any(c.isalpha() for c in column[start + i].as_py())
                best, total = counts.argmax(1), counts.sum(1)
                known = has_letter & bool(model.languages)
                names += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                share = np.divide(counts.max(1), total, out=np.zeros(len(total)), where=total > 0)
                scores += np.where(known, share, 0.0).tolist()
                letter += has_letter.tolist()
            yield pa.record_batch(
                {
                    **{name: batch.column(name) for name in key},
                    "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(scores, pa.float64()),
                    "has_letter": pa.array(letter, pa.bool_()),
                }
            )

    columns = row_key(docs)
    key = list(columns) if keyed else ["doc_id"]
    docs = docs.select(*(columns[name].alias(name) for name in key), "text")
    fields = ", ".join(f"{name} long" for name in key)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double, has_letter boolean")


def with_known_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` without the documents that are null or have no letter, whose language nothing could tell.

    All others stay, also when there was nothing to learn a language from. Rows that share a
    doc_id are told apart by their texts; rows without one stay.
    """
    predicted = predict_languages(docs, model, keyed=True)
    return without(docs, predicted.where(~F.col("has_letter")), row_key(docs))
