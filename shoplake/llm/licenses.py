"""License notices: named licenses, and stretches of text that contain most of a known notice.

Windows of words, which run on across line breaks, are joined with the notices by set
containment. A notice's words are ordered by how many documents have them, rarest first; a
window that contains enough of the notice has one of its rarest words, so only windows
around such a word are looked at. The words on both sides of it give a bound, and the exact
overlap decides. All of it is built from SQL functions and runs where the text is read:
nothing but word counts is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from shoplake.llm.tables import text_session
from shoplake.llm.textspans import match_spans, with_value

#: Names of licenses in texts, and their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: First sentences of common license notices, lower case and without punctuation.
NOTICES = [
    ("agpl", "under the terms of the gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: Words that make another license of a similar notice: a notice is not found next to one that it lacks.
VARIANT_WORDS = {"affero", "lesser", "noncommercial", "noderivatives", "organization", "sharealike"}
#: Words that tell a license from others with a similar notice: a notice that has some is not found without them.
NAMING_WORDS = {"apache", "attribution", "general", "gnu", "mit", "mozilla"} | VARIANT_WORDS

#: Share of a notice's distinct words that a window must contain.
CONTAINMENT_PERCENT = 80
#: Words of a window for each word of the notice, so that names and remarks may stand in between.
WINDOW_FACTOR = 2

#: One character of a word: a letter or digit of ASCII, or any other character beyond it.
_IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_OUTSIDE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = f"{_IN_WORD}++"


def license_scan(docs: DataFrame, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    ``n_base`` counts the places where a name of LICENSE_NAMES stands, ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts (from 0, null
    without any). ``labels`` adds those of the notices that a window of the text, line
    breaks or not, contains to at least ``percent`` per cent. ``score`` is 1 with a name, else the largest such share, else 0.
    Null texts count as empty; repeated rows are returned as often as they occur, and other
    columns are ignored.
    """
    text_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    notices = ordered_notices(docs)
    names = F.filter(_named_licenses(F.col("text")), lambda n: F.size(n["starts"]) > 0)
    name_or_word = r"(?i)license|cc" + _OUTSIDE + "+by"
    rare = _rare_words(notices, percent)
    scanned = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(name_or_word), names).alias("names"),
        F.when(
            F.col("text").rlike(f"(?i)(?<!{_IN_WORD})(?:{'|'.join(rare)})(?!{_IN_WORD})"),
            _contained_notices(F.lower("text"), notices, percent),
        ).alias("notices"),
    )
    starts = F.flatten(F.transform("names", lambda n: n["starts"]))
    base = F.coalesce(F.transform("names", lambda n: n["label"]), F.array().cast("array<string>"))
    more = F.coalesce(F.transform("notices", lambda n: n["label"]), F.array().cast("array<string>"))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    return scanned.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, more)).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _named_licenses(text: Column) -> Column:
    """For each license name, its label and the word numbers at which it starts."""

    def places(name: str) -> Column:
        phrase = f"(?i)(?<!{_IN_WORD})" + f"{_OUTSIDE}+".join(name.split()) + f"(?!{_IN_WORD})"
        spans = match_spans(text, phrase, lambda part: F.regexp_count(part, F.lit(_WORD)))
        return F.transform(spans, lambda span: span["start"])

    return F.array(
        *(F.struct(F.lit(label).alias("label"), places(name).alias("starts")) for name, label in LICENSE_NAMES.items())
    )


def ordered_notices(docs: DataFrame) -> list[tuple[str, list[str], int]]:
    """NOTICES as (label, distinct words, words of a window), the words that fewest documents have first."""
    vocabulary = sorted({word for _, notice in NOTICES for word in notice.split()})
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    present = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words)).alias("word"))
    # One row per word of the notices at most.
    counts = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    return [
        (label, sorted(set(notice.split()), key=lambda w: (counts.get(w, 0), w)), WINDOW_FACTOR * len(notice.split()))
        for label, notice in NOTICES
    ]


def _needed(words: list[str], percent: int) -> int:
    return -(-percent * len(words) // 100)


def _prefix_size(words: list[str], percent: int) -> int:
    return len(words) - _needed(words, percent) + 1


def _rare_words(notices: list[tuple[str, list[str], int]], percent: int) -> list[str]:
    """Words of which every window that contains a notice has at least one."""
    return sorted({word for _, words, _ in notices for word in words[: _prefix_size(words, percent)]})


def _contained_notices(text: Column, notices: list[tuple[str, list[str], int]], percent: int) -> Column:
    """struct(label, share) of every notice that a window of ``text`` contains."""
    rare = _rare_words(notices, percent)

    def share(label: str, notice: list[str], size: int, words: Column, places: Column) -> Column:
        needed, prefix = _needed(notice, percent), notice[: _prefix_size(notice, percent)]
        ordered = F.array(*map(F.lit, notice))
        naming = [word for word in notice if word in NAMING_WORDS]
        others = F.array(*(F.lit(word) for word in sorted(VARIANT_WORDS.difference(notice))))

        def overlap(first: Column, length: int, alone: bool) -> Column:
            """Distinct words of the notice among ``length`` words, 0 without those that name the license.

            With ``alone``, also 0 if a word among them makes it another license.
            """

            def counted(window: Column) -> Column:
                common = F.array_intersect(ordered, window)
                if not alone and not naming:
                    return F.size(common)
                named = F.lit(True)
                for word in naming:
                    named = named & F.array_contains(window, word)
                if alone:
                    named = named & ~F.arrays_overlap(window, others)
                return F.when(named, F.size(common)).otherwise(0)

            return with_value(F.slice(words, first, F.lit(length)), counted)

        def first_window(place: Column) -> Column:
            return F.greatest(place["at"] - size + 1, F.lit(1))

        near = F.filter(
            places, lambda p: p["word"].isin(prefix) & (overlap(first_window(p), 2 * size - 1, alone=False) >= needed)
        )
        best = F.array_max(
            F.transform(
                near,
                lambda p: F.array_max(F.transform(F.sequence(first_window(p), p["at"]), lambda first: overlap(first, size, alone=True))),
            )
        )
        return F.struct(F.lit(label).alias("label"), (F.coalesce(best, F.lit(0)) / len(notice)).alias("share"))

    def contained(words: Column) -> Column:
        numbered = F.transform(
            words, lambda word, i: F.when(word.isin(rare), F.struct(word.alias("word"), (i + 1).alias("at")))
        )
        return with_value(
            F.filter(numbered, lambda place: place.isNotNull()),
            lambda places: F.array(*(share(*notice, words, places) for notice in notices)),
        )

    found = with_value(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), contained)
    return F.filter(found, lambda n: n["share"] * 100 >= percent)
