from __future__ import annotations

import hashlib
import os
import random

import pytest

from shoplake.llm import infill, queries
from shoplake.session import read_input
from tests.llm.rows import ODD_ROWS, table
from tests.llm.test_tokens import TRICKY

#: Invented texts that hold marks or parts of them.
MARKED = ["a <P> b", "<S>", "<<P", "<M", "x<P<S<M", ">>"]


def expected(doc_id, text: str | None) -> tuple:
    """The training text by plain string slices."""
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_slices_and_come_back(spark):
    texts = [text for _, text in ODD_ROWS] + TRICKY + MARKED + ["é\U0001f600中a" * 3] * 150
    rows = [(i * 7, text) for i, text in enumerate(texts)] + [(0, "again"), (0, "again"), (None, "no id")]
    infilled = infill.infill_documents(table(spark, rows))
    restored = infill.restore_documents(infilled).collect()
    assert len(restored) == len(rows)
    for (doc_id, text), row in zip(rows, restored, strict=True):
        assert row[1:6] == expected(doc_id, text)
        assert row.restored == (text or "")
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert infill.restore_documents(infill.infill_documents(table(spark, []))).collect() == []


def test_rotation_exchanges_neighbouring_blocks():
    chance = random.Random(3)
    for _ in range(300):
        data = bytes(chance.randrange(256) for _ in range(chance.randrange(40)))
        start, border, end = sorted(chance.randint(0, len(data)) for _ in range(3))
        turned = bytearray(data)
        infill.rotate(turned, start, border, end)
        assert turned == data[:start] + data[border:end] + data[start:border] + data[end:]


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("<P<", "<S>", "<M>"), ("<P", "<P>", "<M>")])
def test_marks_that_texts_could_imitate_are_refused(marks):
    with pytest.raises(ValueError):
        infill.Infilling(*marks)


def test_other_marks_and_shares(spark):
    how = infill.Infilling("[pre]", "[suf]", "[mid]", rearranged_percent=100, suffix_first_percent=100)
    infilled = infill.infill_documents(table(spark, [(i, f"text number {i}") for i in range(40)]), how)
    rows = infill.restore_documents(infilled, how).collect()
    assert all(r.form == "spm" and r.output.startswith("[suf]") and r.restored == f"text number {r.doc_id}" for r in rows)


def test_digests_of_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in read_input(spark, folder, "documents").collect()}
    for row in queries.infilled_documents(spark, folder).collect():
        n, form, prefix, middle, output = expected(row.doc_id, texts.pop(row.doc_id))
        assert row[1:5] == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert form == "plain" or row.restored_sha256 != row.output_sha256
    assert not texts
