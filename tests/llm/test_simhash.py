from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from shoplake.llm import queries, simhash
from shoplake.session import read_input
from tests.llm.rows import ODD_ROWS, table


def edited_texts(rows: list[tuple[int, str]]) -> dict:
    """Each document's edited text, by plain slices in descending order of ids."""
    line = sorted(rows, reverse=True)
    texts = {}
    for (doc_id, text), (_, following) in zip(line, line[1:] + line[:1], strict=True):
        n = len(text) // 3
        texts[doc_id] = text[: len(text) - n] + following[:n]
    return texts


def plain_fingerprint(spark, text: str) -> int:
    """Votes counted word by word; only the word hashes come from Spark."""
    words = text.lower().split() or [""]
    hashes = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w"), F.xxhash64("w", F.lit(1)))
    votes, total = [0] * 128, 0
    for word, *halves in hashes.collect():
        weight = min(len(word), 12) ** 2
        total += weight
        for i in range(128):
            votes[i] += weight * (halves[i // 64] >> (i % 64) & 1)
    bits = [2 * v > total for v in votes]
    return sum(b << i for i, b in enumerate(bits[:64])) << 64 | sum(b << i for i, b in enumerate(bits[64:]))


def test_fingerprints_and_edits_of_odd_rows(spark):
    rows = [(i, t) for i, (_, t) in enumerate(ODD_ROWS)]
    got = {r.doc_id: r for r in simhash.edit_robustness(table(spark, rows)).collect()}
    edited = edited_texts([(i, t or "") for i, t in rows])
    assert got.keys() == edited.keys()
    for doc_id, text in rows:
        row = got[doc_id]
        assert row.n_chars == len(text or "")
        assert row.edited_sha256 == hashlib.sha256(edited[doc_id].encode()).hexdigest()
        if len(text or "") < 3000:
            assert int(row.fingerprint, 16) == plain_fingerprint(spark, text or "")
        following = got[max((k for k in got if k < doc_id), default=max(got))]
        for near, other in ((row.near_edited, row.edited_fingerprint), (row.near_next, following.fingerprint)):
            assert near == 1 - (int(row.fingerprint, 16) ^ int(other, 16)).bit_count() / 128
    assert got[3].fingerprint == got[4].fingerprint == got[5].fingerprint


def test_repeated_missing_and_single_rows(spark):
    twice = simhash.edit_robustness(table(spark, [(5, "a b"), (5, "a b"), (5, "c"), (None, "d e f"), (40, "x y")])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in twice) == [(0, 5), (5, 1), (5, 3), (5, 3), (40, 3)]
    assert [r.n_near for r in twice if r.doc_id == 40] == [1]
    assert simhash.edit_robustness(table(spark, [(1, "alone it is")])).first().near_next == 1
    assert simhash.edit_robustness(table(spark, [])).collect() == []


def test_search_finds_every_near_fingerprint(spark):
    chance = random.Random(6)
    centres = [chance.getrandbits(128) for _ in range(5)]
    prints = {c ^ sum(1 << b for b in chance.sample(range(128), chance.randrange(12))) for c in centres for _ in range(60)}
    signed = [tuple(int.from_bytes(p.to_bytes(16)[i : i + 8], signed=True) for i in (0, 8)) for p in sorted(prints)]
    index = spark.createDataFrame(signed, "high long, low long")
    for radius in (0, 2, 3, 5, 7):
        found = simhash.within_radius(index.limit(40), index, radius).count()
        queries_ = sorted(prints)[:40]
        assert found == sum((a ^ b).bit_count() <= radius for a in queries_ for b in prints)


def test_edited_texts_stay_nearer_than_others(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = queries.document_fingerprints(spark, folder).where("n_chars > 200").collect()
    assert sum(r.near_edited > r.near_next for r in rows) > 0.95 * len(rows)
    expected = edited_texts([(r.doc_id, r.text or "") for r in read_input(spark, folder, "documents").collect()])
    assert all(r.edited_sha256 == hashlib.sha256(expected[r.doc_id].encode()).hexdigest() for r in rows)
