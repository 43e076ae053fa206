from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import alignment, queries
from shoplake.session import read_input
from tests.llm.rows import ODD_ROWS, table
from tests.llm.test_tokens import TRICKY

MORE = ["a<s>b </s> <0x41> ▁ <unk>", " x", "x ", "x  y   z\n\n w", "ﬁ ① ｆｕｌｌ", " hard space", "don 't 's"]


def naive(texts: dict) -> dict:
    """Every text's tokens, cuts and links by plain loops over byte offsets."""
    a_file, b_file = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    a_tokens = alignment.ByteTokenizer(a_file).tokens
    found = {}
    for key, text in texts.items():
        pairs, counts = [], (0, 0)
        if text:
            a_ids = a.encode(" " + text, add_special_tokens=False)
            lengths = [len(a_tokens[i]) for i in a_ids.ids]
            b_ids = b.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, b.id_to_piece(b_ids))]
            if b"".join(pieces) == b" " + text.encode():
                a_ends, b_ends = (np.cumsum(sizes).tolist() for sizes in (lengths, [len(p) for p in pieces]))
                cuts = sorted(set(a_ends) & set(b_ends))
                start = 0
                for cut in cuts:
                    own = [[i for i, end in zip(ids, ends) if start < end <= cut] for ids, ends in ((a_ids.ids, a_ends), (b_ids, b_ends))]
                    pairs.append(own)
                    start = cut
                counts = len(a_ids.ids), len(b_ids)
        found[key] = (*counts, pairs)
    return found


def expected_summary(texts: dict) -> dict:
    groups = naive(texts)
    counts = Counter((a[-1], b[-1]) for _, _, own in groups.values() for a, b in own)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = {}
    for key, (n_a, n_b, own) in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        rows[key] = (
            n_a, n_b, len(own), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )
    return rows


def odd_texts() -> dict:
    texts = [t for _, t in ODD_ROWS if len(t or "") < 3000] + TRICKY + MORE
    return dict(enumerate(texts))


def test_counts_and_digests_equal_plain_loops(spark):
    texts = odd_texts()
    got = alignment.alignment_summary(table(spark, list(texts.items())))
    assert {r[0]: r[1:] for r in got.collect()} == expected_summary(texts)


def test_groups_of_documents(spark):
    texts = odd_texts()
    expected = naive(texts)
    for row in alignment.align_documents(table(spark, list(texts.items()))).collect():
        a = np.split(np.array(row.a_ids), row.a_ends)[:-1]
        b = np.split(np.array(row.b_ids), row.b_ends)[:-1]
        assert [[x.tolist(), y.tolist()] for x, y in zip(a, b, strict=True)] == expected[row.doc_id][2]


def test_long_empty_and_repeated_rows(spark):
    rows = [(1, "word " * 30_000), (1, "word " * 30_000), (2, "x" * 60_000), (None, None)]
    got = sorted(alignment.alignment_summary(table(spark, rows)).collect(), key=lambda r: r.doc_id or 9)
    assert [r.doc_id for r in got] == [1, 1, 2, None]
    assert got[0] == got[1] and got[0].n_groups >= 30_000 and got[3].n_a == 0
    assert alignment.alignment_summary(table(spark, [])).collect() == []


def test_doubling_reaches_the_last_token_of_long_chains():
    chance = np.random.default_rng(1)
    cuts = [np.unique(np.append(chance.integers(1, 100_000, 60_000), 100_000)) for _ in range(2)]
    last = alignment.last_tokens(*cuts)
    shared = np.intersect1d(*cuts)
    ends = np.concatenate(cuts)
    assert np.array_equal(ends[last], shared[np.searchsorted(shared, ends)])


def test_alignment_query_on_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in read_input(spark, folder, "documents").collect() if len(r.text or "") < 3000}
    got = {r[0]: r for r in queries.token_alignment(spark, folder).collect()}
    for key, (n_a, n_b, groups) in naive(dict(list(texts.items())[:30])).items():
        assert got[key][1:4] == (n_a, n_b, len(groups))
