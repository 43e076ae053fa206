"""Fill-in-the-middle training texts: a text's middle moves to its end, behind marks.

Each text is one bytearray. Marks are put in front of its three parts, then two
neighbouring blocks change places by three reversals (each block, then both together).
The same rotation the other way and removing the marks gives the text back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.llm import wordhash
from shoplake.llm.tables import text_session

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Infilling:
    """How texts are rearranged: the marks, the shares of forms and the seed of the choices.

    A mark's first character must stand nowhere else in a mark, and no mark may begin with
    another one. A mark in the output is then never part text, part mark.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    seed: str = "1"

    def __post_init__(self):
        marks = self.marks
        if not all(marks) or any(first[0] in other[1:] for first in marks for other in marks):
            raise ValueError("a mark's first character must not occur again in any mark")
        if any(a != b and b.startswith(a) for a in marks for b in marks) or len(set(marks)) < 3:
            raise ValueError("no mark may be equal to or begin with another one")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def choose(self, doc_id: int | None, n_chars: int) -> tuple[str, int, int]:
        """The form and the two cuts (in characters) of a document, from its id alone."""
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).hexdigest()
        one, other, form, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        cuts = sorted((one % (n_chars + 1), other % (n_chars + 1)))
        if form % 100 >= self.rearranged_percent:
            return PLAIN, *cuts
        return (SUFFIX_FIRST if order % 100 < self.suffix_first_percent else PREFIX_FIRST), *cuts


def rotate(data: bytearray, start: int, border: int, end: int) -> None:
    """Exchange ``data[start:border]`` and ``data[border:end]`` in place, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, border), (border, end), (start, end)):
        half = (b - a) // 2
        left, right = view[a : a + half], view[b - half : b][::-1]
        kept = left.copy()
        left[:] = right
        right[:] = kept


def rearrange(text: bytes, cuts: tuple[int, int], form: str, how: Infilling) -> bytearray:
    """``text`` with its parts marked and put in the order of ``form``; cuts are byte positions."""
    data = bytearray(text)
    prefix, suffix, middle = (mark.encode() for mark in how.marks)
    data[cuts[1] : cuts[1]] = suffix
    data[cuts[0] : cuts[0]] = middle
    data[0:0] = prefix
    middle_at = len(prefix) + cuts[0]
    suffix_at = middle_at + len(middle) + cuts[1] - cuts[0]
    rotate(data, 0 if form == SUFFIX_FIRST else middle_at, suffix_at, len(data))
    return data


def restore(output: bytes, form: str, how: Infilling) -> bytes:
    """The text that :func:`rearrange` was given."""
    data = bytearray(output)
    if form == PLAIN:
        return bytes(data)
    prefix, suffix, middle = (mark.encode() for mark in how.marks)
    start = data.index(suffix)
    border = data.index(prefix if form == SUFFIX_FIRST else middle)
    rotate(data, start, border, len(data))
    for mark in (suffix, middle, prefix):  # from the last one to the first
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def infill_documents(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs(doc_id, text)``.

    ``n`` and the lengths count characters (code points); ``output`` is the training text.
    Empty and null texts, texts that contain a mark, and the share that ``how`` leaves out
    stay as they are: their form is ``plain`` and their lengths are null. The choice depends
    on doc_id only (a missing one counts as one further id), so a rerun gives the same texts.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    marks = [mark.encode() for mark in how.marks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = wordhash.text_bytes(batch.column("text"))
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                starts = np.flatnonzero((text & 0xC0) != 0x80)  # bytes that begin a character
                form, first, second = how.choose(doc_id, len(starts))
                raw = text.tobytes()
                if form == PLAIN or not raw or any(mark in raw for mark in marks):
                    rows.append((len(starts), PLAIN, None, None, raw))
                    continue
                cuts = [int(starts[c]) if c < len(starts) else len(raw) for c in (first, second)]
                rows.append((len(starts), form, first, second - first, bytes(rearrange(raw, cuts, form, how))))
            n, forms, prefixes, middles, outputs = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n": pa.array(n, pa.int64()),
                    "form": pa.array(forms, pa.string()),
                    "prefix_chars": pa.array(prefixes, pa.int64()),
                    "middle_chars": pa.array(middles, pa.int64()),
                    "output": pa.array(outputs, pa.binary()).cast(pa.string()),
                }
            )

    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def restore_documents(infilled: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """``infilled(form, output, ...)`` with the original text in a further column ``restored``.

    An existing column of that name is replaced.
    """
    infilled = infilled.drop("restored")
    names = infilled.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            forms = batch.column("form").to_pylist()
            texts = [restore(output, form, how) for output, form in zip(outputs, forms, strict=True)]
            restored = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch([*batch.columns, restored], [*names, "restored"])

    return infilled.mapInArrow(run, StructType([*infilled.schema.fields, StructField("restored", StringType())]))
