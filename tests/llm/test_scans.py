from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import contamination, licenses, personal_data, queries, secret_scan
from shoplake.llm.textspans import match_spans
from tests.llm.rows import ODD_ROWS, PLAIN, lowered, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    ("long", " ".join(f"item{i % 17}" for i in range(40))),
    ("short", "Only five words in here"),
    ("empty", "..."),
    ("none", None),
    ("one", "singular"),
    ("long2", "unrelated " + " ".join(f"item{i % 17}" for i in range(5, 25))),
]


def passages(rows, items, window):
    """All windows compared with all positions."""
    wanted: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            wanted.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = []
    for doc_id, text in rows:
        words = WORD.findall(lowered(text))
        hit, found = set(), set()
        for size in {len(w) for w in wanted}:
            for i in range(len(words) - size + 1):
                if own := wanted.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(expected, key=str)


@pytest.mark.parametrize("items", [ITEMS, ITEMS[:1], ITEMS[2:4], []])
@pytest.mark.parametrize("most_words", [1_000_000, 30])
def test_contamination(spark, monkeypatch, items, most_words):
    monkeypatch.setattr(contamination.item_automata, "__defaults__", (most_words,))
    text = ITEMS[0][1]
    rows = [*ODD_ROWS, (20, f"Before. {text.upper()}! after"), (21, text[:70]), (22, "only FIVE words in here, singular")]
    rows += [(23, " ".join(text.split()[3:20]) + " item3 item4"), (24, "only five words"), (25, "in here")]
    got = contamination.contamination(table(spark, rows), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == passages(rows, items, 13)


def test_contaminated_documents_go_and_clean_ones_stay(spark):
    docs = table(spark, [(1, PLAIN), (2, ITEMS[0][1]), (3, (PLAIN + " ") * 40 + ITEMS[0][1][:90])])
    kept = contamination.without_contaminated(docs, spark.createDataFrame(ITEMS[:1], "item_id string, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_long_or_frequent_passages_are_cut_out(spark):
    item, filler = ITEMS[0][1], "\u00e9t\u00e9, " * 2000
    short = " ".join(item.split()[:13])
    rows = [(1, f"Before ({item.upper()}) after."), (2, filler + short), (3, f"{filler}{item}; \u00e9 {short}!"), (4, None), (5, "")]
    items = spark.createDataFrame(ITEMS[:1], "item_id string, text string")
    got = dict(tuple(r) for r in contamination.cut_passages(table(spark, rows), items, longest=20).collect())
    assert got == {1: "Before () after.", 2: filler + short, 3: f"{filler}; \u00e9 {short}!", 4: None, 5: ""}


def test_match_spans_are_those_of_a_regular_expression(spark):
    texts = ["", "ab", "xabyabab", "ab\U0001f600ab", "none"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", match_spans("text", "(?:ab)"))
    for text, spans in found.collect():
        assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("ab", text)]


def test_license_names_and_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    rows = [
        *ODD_ROWS,
        (20, "Under the MIT License. Or GNU general, public\nlicense! mit license"),
        (21, "limit license, mit licensed, CC  BY-NC 4.0"),
        (22, f"some text\n// {notice}\nmore"),
        (23, notice.replace(" ", "\n")),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_scan(table(spark, rows)).collect()}
    assert got[20] == (11, 3, 2, 9, "gpl,mit", "gpl,mit", 1.0)
    assert got[21] == (9, 1, 4, 4, "cc-by", "cc-by", 1.0)
    assert got[22][1:] == (0, None, None, "", "bsd", 1.0)
    assert got[23][4:] == ("", "bsd", 1.0)
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert licenses.license_scan(table(spark, [])).collect() == []


def test_license_notices_wrap_and_stay_together(spark):
    isc = "Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted"
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    words = "released under the license".split()
    rows = [
        (1, f"/*\n * {isc}, provided"),
        (2, f"{PLAIN}\n# {bsd}"),
        (3, "released under the Apache License"),
        (4, (" " + "filler " * 40).join([*words, "mit"])),
        (5, "Released under the\nMIT terms"),
    ]
    got = {r.doc_id: r.labels for r in licenses.license_scan(table(spark, rows)).collect()}
    assert got == {1: "isc", 2: "bsd", 3: "apache", 4: "", 5: "mit"}


def test_similar_licenses_keep_their_own_labels(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    boost = (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license"
    )
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    expected = {
        gnu.format(""): "gpl", gnu.format("Affero "): "agpl", gnu.format("Lesser "): "lgpl", boost: "boost", mit: "mit",
        cc.format(""): "cc-by", cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd", cc.format("-ShareAlike"): "cc-by-sa",
        cc.format("-NonCommercial"): "cc-by-nc", f"{mit}. {PLAIN} {PLAIN} {boost}": "boost,mit",
    }
    rows = list(enumerate(expected))
    got = {r.doc_id: r.labels for r in licenses.license_scan(table(spark, rows)).collect()}
    assert got == dict(enumerate(expected.values()))


#: Invented addresses and numbers.
PERSONAL = [
    (20, "write to a.b+c@mail.example.org, x@y or q@r.s_t@u.v."),
    (21, "hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5.6.7.8"),
    (22, "card 4111 1111 1111 1111, not 4111-1111-1111-1112"),
    (23, "call +1 (555) 010-9999 or +12"),
    (24, "7" * 30_000),
    (25, "\U0001f600 x@y.zz"),
]


def test_personal_data(spark):
    got = {r.doc_id: r.findings for r in personal_data.personal_data(table(spark, ODD_ROWS + PERSONAL)).collect()}
    fixed = {i: [(f.kind, f.start, f.end) for f in own if f.kind != "learned"] for i, own in got.items()}
    assert fixed[20] == [("email", 9, 31), ("email", 40, 45), ("email", 45, 51)]
    assert fixed[21] == [("ip", 6, 14), ("ip", 30, 37), ("ip", 38, 45)]
    assert fixed[22] == [("card", 5, 24)]
    assert fixed[23] == [("phone", 5, 22)]
    assert fixed[24] == fixed[1] == fixed[2] == []
    assert fixed[25] == [("email", 2, 8)]
    assert personal_data.personal_data(table(spark, [])).collect() == []


def test_trees_and_threshold_follow_all_proposals(spark):
    # 24 of 25 proposals are confirmed, which a fixed number of examples of each label would hide.
    proposal = F.struct(
        F.col("id").alias("start"),
        (F.col("id") + 9).alias("end"),
        (F.col("id") % 25 > 0).alias("known"),
        F.array((F.col("id") % 2).cast("double"), F.lit(1.0)).alias("features"),
    )
    spans = spark.range(15_000).select(F.col("id").alias("doc_id"), F.array(proposal).alias("proposals"))
    trees, threshold = personal_data.fit_trees(spans)
    assert trees
    assert 0 < threshold < float("inf")


def test_secrets_are_found_and_the_network_learns_from_them(spark):
    # Invented keys and numbers.
    rows = [*ODD_ROWS, (20, 'PASSWORD = "hunter22" and token: abc'), (21, "AKIA" + "Z9" * 9), (22, "\U0001f600 " + "0af" * 9)]
    rows += [(100 + i, f"value token = {i * 7919:08x}{i * 104729:016x}") for i in range(80)]
    rows += [(300 + i, f"order number {10**17 + i * 7919} was sent") for i in range(80)]
    candidates = secret_scan.find_candidates(table(spark, rows))
    network = secret_scan.fit_network(candidates)
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in secret_scan.find_secrets(candidates, network).collect()}
    assert found[20] == [("assign", 0, 20)]
    assert found[21][0] == ("access", 0, 22)
    assert found[22] == [("hex", 2, 29)]
    assert found[1] == found[2] == []
    assert not any(found[300 + i] for i in range(80))
    view = secret_scan._token("value token = 00ab12cd99ef01ab34cd56ef", 14, 38, [])["view"]
    assert network.probability([view])[0] > network.threshold
    assert secret_scan.find_candidates(table(spark, [])).collect() == []


def test_every_part_of_a_token_is_judged(spark):
    # Invented keys; the second one has no digit.
    path = "/srv/shared/folder/of/some/long/name/with/many/parts/and/no/digit/at/all/before/the/key/"
    keys = ["00ab12cd99EF01ab34cd", "QwErTyUiOpAsDfGhJkLz"]

    class KnowsKeys(secret_scan.CharacterNetwork):
        def probability(self, views):
            return np.array([any(key in view for key in keys) for view in views], dtype=float)

    network = KnowsKeys.untrained()
    network.threshold = 0.5
    candidates = secret_scan.find_candidates(table(spark, [(1, path + keys[0]), (2, keys[1]), (3, path)]))
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in secret_scan.find_secrets(candidates, network).collect()}
    assert found == {1: [("learned", 0, len(path) + 20)], 2: [("learned", 0, 20)], 3: []}


def test_the_threshold_follows_the_least_recall(spark, monkeypatch):
    # Invented keys and numbers.
    rows = [(i, f"value token = {i * 7919:08x}{i * 104729:016x}, number {10**17 + i * 7919}") for i in range(20)]
    # An untrained network gives every view the probability that its bias says.
    monkeypatch.setattr(secret_scan.CharacterNetwork, "train", lambda self, *_: setattr(self, "bias", np.log(0.25)))
    network = secret_scan.fit_network(secret_scan.find_candidates(table(spark, rows)))
    assert network.threshold == pytest.approx(0.2)
    assert network.recall == network.false_alarms == 1


def test_the_network_learns_from_every_token(spark, monkeypatch):
    # Invented keys and numbers, more than any one task takes.
    rows = [(i, f"value token = {i * 7919:08x}{i * 104729:016x}, number {10**17 + i * 7919}") for i in range(4000)]
    monkeypatch.setattr(secret_scan, "SHARE", 2000)
    seen, train = [], secret_scan.CharacterNetwork.train
    monkeypatch.setattr(secret_scan.CharacterNetwork, "train", lambda self, rows: (seen.append(rows.count()), train(self, rows)))
    network = secret_scan.fit_network(secret_scan.find_candidates(table(spark, rows)))
    assert 5500 < seen[0] < 6500  # three quarters of 8,000
    assert network.recall >= secret_scan.LEAST_RECALL
    assert network.false_alarms <= 0.05


def test_the_threshold_is_set_on_whole_tokens(spark):
    # Invented keys, and paths of several views each.
    rows = [(i, f"value token = {i * 7919:08x}{i * 104729:016x}") for i in range(200)]
    rows += [(1000 + i, f"see /srv/shared/folder/{'part/' * (i % 30)}of/number/{i * 7919}/readme") for i in range(200)]
    candidates = secret_scan.find_candidates(table(spark, rows))
    network = secret_scan.fit_network(candidates)
    assert network.recall >= secret_scan.LEAST_RECALL
    assert network.false_alarms <= 0.05
    found = secret_scan.find_secrets(candidates, network).where("doc_id >= 1000").collect()
    assert sum(bool(r.findings) for r in found) <= 0.05 * len(found)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def span_digests(spark, folder, query, rows, patterns):
    """Compare a query's counts and digests with plain regular expressions."""
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, valid)) in enumerate(patterns.items())
            for m in re.finditer(pattern, text or "")
            if valid(m)
        ]
        counts = [sum(rank == i for _, rank, _ in found) for i in range(len(patterns))]
        expected.append((doc_id, *counts, digest(",".join(span for *_, span in sorted(found)))))
    got = query(spark, str(folder)).select("doc_id", *(f"n_{kind}" for kind in patterns), "base_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def n_digits(match):
    return sum(c.isdigit() for c in match[0])


def test_personal_data_digests_equal_regular_expressions(spark, tmp_path):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m) <= 15),
    }
    # Invented addresses; the last text has thousands of them.
    many = "\u00e9 ".join(f"user{i}@mail{i % 7}.example.org, 10.0.{i % 300}.{i % 199}" for i in range(5000))
    span_digests(spark, tmp_path, queries.document_personal_data, [*ODD_ROWS, *PERSONAL, (30, many)], patterns)


def test_secret_digests_equal_regular_expressions(spark, tmp_path):
    patterns = {
        "assign": (
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda m: len(m[2]) >= 6,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    # Invented keys.
    rows = [(20, "\u00e9 Api_Key: 'abc.def/1' secret=12345 token='tokens=a1b2c3'"), (21, "AKIA" + "Z9" * 9 + " AKIA12"), (22, "0af" * 9)]
    rows += [(30, " ".join(f"password={i:030x}" for i in range(3000)))]
    span_digests(spark, tmp_path, queries.document_secrets, ODD_ROWS + rows, patterns)


def test_contamination_digests(spark, tmp_path):
    rows = [*ODD_ROWS, (20, ITEMS[0][1]), (21, f"{PLAIN} {PLAIN} singular"), (22, "only five words in here, singular")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [
        (doc_id, n, hit, len(items), digest(",".join(items)), hit > 0 and 20 * hit >= n)
        for doc_id, n, hit, items in passages(rows, ITEMS, 13)
    ]
    got = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
