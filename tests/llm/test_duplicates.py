from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import exact_dedup, jaccard
from shoplake.llm.components import connected_components
from shoplake.llm.tables import with_key_in
from tests.llm.rows import ODD_ROWS, PLAIN, lowered, table


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = lowered(text).replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_groups(rows, size, percent):
    sets = {doc_id: shingles(text, size) for doc_id, text in rows if doc_id is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in sets.items()}


def variants() -> list[tuple[int, str]]:
    """Texts with some words replaced, so that similarities fall on both sides of the limit."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(6):
        base = [chance.choice(words) for _ in range(60 + 30 * family)]
        for _ in range(7):
            own = list(base)
            for _ in range(chance.randrange(4)):
                own[chance.randrange(len(own))] = chance.choice(words)
            rows.append((100 + len(rows), " ".join(own)))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    rows = [r for r in ODD_ROWS if r[0] is not None] + variants()
    got = jaccard.near_duplicates(table(spark, rows), size, percent).collect()
    assert len(got) == len(rows)
    assert {r[0]: (r[1], r[2]) for r in got} == near_groups(rows, size, percent)


def test_family_larger_than_a_block_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 5)
    rows = variants()
    got = jaccard.near_duplicates(table(spark, rows), 4, 85).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == near_groups(rows, 4, 85)


def searched_in_blocks(spark, linked):
    """Links and tasks of 100 nodes in one group, in blocks of 10, where ``linked(a, b)`` says what is a link."""
    passes = []

    def search(dealt):
        tasks = defaultdict(set)
        for r in dealt.collect():
            for task in r.tasks:
                tasks[task].add(r.node)
        passes.append(tasks)
        found = [(a, b) for own in tasks.values() for a in own for b in own if a < b and linked(a, b)]
        return spark.createDataFrame(found, "a long, b long")

    groups = connected_components(jaccard.linked_in_blocks(spark.range(100).selectExpr("id node", "7L group"), 10, search))
    return passes, dict(tuple(r) for r in groups.collect())


def test_near_copies_are_compared_with_one_block_only(spark):
    passes, groups = searched_in_blocks(spark, lambda a, b: True)
    assert groups == dict.fromkeys(range(100), 0)
    assert len(passes) == 1 and sum(map(len, passes[0].values())) < 300


def test_nodes_left_apart_are_compared_with_all_others_in_bounded_blocks(spark):
    passes, groups = searched_in_blocks(spark, lambda a, b: b == a + 1)
    assert groups == dict.fromkeys(range(100), 0)
    assert len(passes) == 2 and max(len(own) for tasks in passes for own in tasks.values()) <= 50


def test_long_shingle_lists_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LIST_DOCUMENTS", 3)
    rows = variants()
    got = jaccard.near_duplicates(table(spark, rows), 4, 85).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == near_groups(rows, 4, 85)


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    near = PLAIN.replace("fence", "wall")
    rows = [(5, near), (5, "clean words of its own that nothing else has"), (3, PLAIN), (9, "clean words of its own that nothing else has now")]
    got = sorted((r.doc_id, r.component_id) for r in jaccard.near_duplicates(table(spark, rows), 3, 80).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (9, 5)]
    kept = jaccard.one_of_each_group(table(spark, rows), 3, 80).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, PLAIN), rows[1]]


def test_near_duplicates_without_rows_or_ids(spark):
    assert jaccard.near_duplicates(table(spark, []), 4, 85).collect() == []
    got = jaccard.near_duplicates(table(spark, [(None, PLAIN), (5, PLAIN), (None, "a b")]), 4, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5)]


def test_divide_skip_finds_what_intersections_find():
    chance = np.random.default_rng(5)
    base = chance.choice(1000, 80, replace=False)
    sets = [np.unique(np.concatenate([base[chance.random(80) < 0.95], chance.choice(1000, 4)])) for _ in range(40)]
    index = jaccard.ListIndex(sets)
    for i, own in enumerate(sets):
        expected = [
            j for j, s in enumerate(sets) if 100 * len(np.intersect1d(own, s)) >= 85 * len(np.union1d(own, s))
        ]
        assert index.search(i, np.ones(40, bool), 85).tolist() == expected


def test_components_of_a_chain_a_star_and_a_self_link(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 31)} | {100 + i: 100 for i in range(20)}


def exact_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    return sorted(expected, key=str)


def test_exact_duplicates(spark):
    got = exact_dedup.duplicate_groups(table(spark, ODD_ROWS)).collect()
    assert sorted((tuple(r) for r in got), key=str) == exact_groups(ODD_ROWS)
    assert exact_dedup.duplicate_groups(table(spark, [])).collect() == []


def test_one_row_of_each_text_is_left(spark):
    docs = table(spark, ODD_ROWS)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [2, 3, 7, 8, 9, 10, 11]


def test_a_distinct_text_stays_when_its_id_also_has_a_duplicate(spark):
    rows = [(5, "A"), (5, "B"), (9, "a"), (7, "C"), (7, "c"), (7, "D")]
    kept = exact_dedup.without_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id, lowered(r.text)) for r in kept) == [(5, "b"), (7, "c"), (7, "d"), (9, "a")]


def test_a_column_named_like_the_digest_is_kept(spark):
    docs = table(spark, [(1, "a"), (2, "A"), (3, "b")]).withColumnRenamed("shingle", "text_digest")
    kept = exact_dedup.without_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text_digest) for r in kept) == [(2, "s"), (3, "s")]


def test_spilled_parts_give_the_same_groups():
    chance = random.Random(1)
    texts = [bytes(chance.choices(b"abc", k=6)) for _ in range(3000)]
    records = [(hash(t) % (1 << 64), t, i, 1) for i, t in enumerate(texts)]
    expected = defaultdict(list)
    for i, text in enumerate(texts):
        expected[text].append(i)
    got = {text: (keep, rows) for _, text, keep, rows in exact_dedup.grace_groups(records, table_bytes=5000)}
    assert got == {text: (max(ids), len(ids)) for text, ids in expected.items()}


def test_only_texts_of_wanted_rows_are_left_for_the_shuffle(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(jaccard, "with_key_in", lambda *a: joined.append(with_key_in(*a)) or joined[-1])
    rows = [(1, PLAIN), (2, PLAIN.replace("fence", "wall")), (3, "words that no other text has"), (4, None)]
    got = jaccard.near_duplicates(table(spark, rows), 3, 80).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (3, 3), (4, 4)]
    assert [sorted(r.doc_id for r in texts.collect()) for texts in joined] == [[1, 2]]


def test_groups_with_the_same_nodes_are_searched_once(spark):
    members = spark.createDataFrame([(n, g) for g in range(40) for n in (1, 2, 3)] + [(1, 90), (4, 90), (5, 91)], "node long, group long")
    dealt = []

    def search(rows):
        dealt.extend(rows.collect())
        return rows.select(F.lit(1).cast("long").alias("a"), F.col("node").alias("b"))

    links = jaccard.linked_in_blocks(members, 100, search)
    assert sorted(r.node for r in dealt) == [1, 1, 2, 3, 4]
    assert {r.b for r in links.collect()} == {1, 2, 3, 4}
