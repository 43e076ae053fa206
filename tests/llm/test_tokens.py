from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoplake.llm import bpe, packing
from tests.llm.rows import ODD_ROWS, table

#: Invented texts around what tokenizers treat specially.
TRICKY = [
    "don't WE'LL it's 1234 a1b2 École straße İstanbul ΣΣ",
    "a<|endoftext|>b <|startoftext|> c",
    "tab\tnew\nline\r\nform\x0cfeed\x1cseparator\x85next hard wide",
    "  two  blanks ́ combining é ẛ̣",
]


def test_ids_and_texts_agree_with_the_tokenizer(spark):
    chance = random.Random(2)
    long_text = " ".join(chance.choice(["alpha", "Beta,", "gamma\n", "d3lta", "épsilon"]) for _ in range(5000))
    rows = [(i, t) for i, (_, t) in enumerate(ODD_ROWS)] + [(100 + i, t) for i, t in enumerate([*TRICKY, long_text])]
    encoded = bpe.encode_documents(table(spark, rows))
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()}
    assert decoded == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    assert bpe.encode_documents(table(spark, [])).collect() == []


def test_shared_passages_give_the_same_chunks():
    chance = np.random.default_rng(4)
    passage = chance.integers(97, 123, 4000).astype(np.uint8)
    alone = bpe.cut_positions(passage)
    shifted = bpe.cut_positions(np.concatenate([chance.integers(97, 123, 777).astype(np.uint8), passage])) - 777
    after_start = alone[alone > bpe.ROLLING_WINDOW]
    assert len(after_start) > 5
    assert set(after_start.tolist()) <= set(shifted.tolist())


def test_packed_rows_hold_every_document(spark):
    rows = [(i, t) for i, (_, t) in enumerate(ODD_ROWS)] + [(100 + i, t) for i, t in enumerate(TRICKY)]
    packed = packing.pack_documents(table(spark, rows), length=64, block_tokens=5000).collect()
    parts: dict[int, dict[int, list[int]]] = {}
    for row in packed:
        ids, positions = (np.frombuffer(c, "<u2") for c in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == 64
        for segment, start, end in zip(row.segments, row.cumulative_lengths, row.cumulative_lengths[1:], strict=False):
            assert positions[start:end].tolist() == list(range(end - start))
            parts.setdefault(segment.doc_id, {})[segment.first_token] = ids[start:end].tolist()
    encoder = packing.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for doc_id, text in rows:
        ids = [i for _, part in sorted(parts[doc_id].items()) for i in part]
        assert ids == [*encoder.encoding.encode_ordinary(text or ""), encoder.end_of_text]
        assert encoder.encoding.decode(ids[:-1]) == (text or "")
    assert packing.pack_documents(table(spark, [])).collect() == []


def test_best_fit_takes_the_tightest_row():
    chance = random.Random(9)
    sizes = np.array([chance.randint(1, 50) for _ in range(400)])
    rows: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [i for i, used in enumerate(rows) if used + size <= 50]
        if fitting:
            rows[max(fitting, key=lambda i: rows[i])] += size
        else:
            rows.append(size)
    packed = packing.best_fit_decreasing(sizes, 50)
    assert sorted(int(sizes[row].sum()) for row in packed) == sorted(rows)
    assert sorted(i for row in packed for i in row) == list(range(400))


def test_offsets_of_sliced_columns_are_respected():
    column = pa.array(["skipped text", "one two", None, "three"]).slice(1)
    encoder = bpe.ChunkEncoder(bpe.default_tokenizer())
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in ("one two", "", "three")]
    assert [i.tolist() for i in encoder.encode_column(column)] == expected
