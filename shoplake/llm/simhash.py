"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Every word votes on each bit of its text's fingerprint: for 1 where the word's hash has a 1,
else for 0. Long words say more about a text than short ones, so a word's vote weighs the
square of its length. No corpus statistics are used: a text's fingerprint never changes.

Two fingerprints that differ in at most ``radius`` of their bits agree in some blocks of
bits wherever the differences lie. There is one table for every choice of blocks, keyed by
them, so the search is an equality join followed by an exact comparison.

Everything is SQL functions; no Python code runs on the rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored, text_session

#: Bits of a fingerprint, kept as two 64-bit numbers.
BITS = 128
#: Letters from which on a word's length no longer adds to its weight.
LONG_WORD = 12
#: Bits in which near fingerprints differ at most.
RADIUS = 3
#: Two 32-bit counters in one number: where a hash, shifted by up to 31 bits, votes.
_COUNTERS = 1 << 32 | 1
#: What stands for a missing doc_id, which sorts after all others.
_NO_ID = -(1 << 63)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, high, low): the fingerprint of every text of ``texts(*keys, text)``.

    Words are separated by white space, with letters in lower case; a text without words has
    the fingerprint 0. ``keys`` must tell different texts apart; rows equal in them are taken
    as one. The weights of a text's words may add up to 2**31 (about 15 million long words).
    """
    words = texts.select(*keys, F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    length = F.least(F.length("word"), F.lit(LONG_WORD)).cast("long")
    hashed = words.select(
        *keys, (length * length).alias("weight"), F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1")
    )
    votes = [
        F.sum(F.col("weight") * F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(_COUNTERS))).alias(f"v{half}_{bit}")
        for half in (0, 1)
        for bit in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    return counted.select(*keys, _majority(0).alias("high"), _majority(1).alias("low"))


def _majority(half: int) -> Column:
    """The 64 bits that have more than half of the weight."""
    bits = []
    for bit in range(32):
        votes = F.col(f"v{half}_{bit}")
        for count, place in ((votes.bitwiseAND(F.lit((1 << 32) - 1)), bit), (F.shiftrightunsigned(votes, 32), bit + 32)):
            value = 1 << place if place < 63 else _NO_ID
            bits.append(F.when(2 * count > F.col("total"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda all_bits, own: all_bits.bitwiseOR(own))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(high, low, near_high, near_low, distance): for each fingerprint of ``queries(high, low)``, all of ``index`` near it.

    Equal fingerprints count once on both sides. ``radius`` is below 16.
    """
    n_blocks = next(n for n in (4, 8, 16) if n > radius)
    width = BITS // n_blocks

    def keyed(prints: DataFrame, *names: str) -> DataFrame:
        blocks = [
            F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << width) - 1))
            for half in ("high", "low")
            for shift in range(0, 64, width)
        ]
        tables = combinations(blocks, n_blocks - radius)
        keys = F.array(*(F.xxhash64(F.lit(number), *chosen) for number, chosen in enumerate(tables)))
        distinct = prints.select("high", "low").distinct()
        return distinct.select(F.col("high").alias(names[0]), F.col("low").alias(names[1]), F.explode(keys).alias("key"))

    pairs = keyed(queries, "high", "low").join(keyed(index, "near_high", "near_low"), "key")
    bits = distance(*map(F.col, ("high", "low", "near_high", "near_low")))
    return pairs.select("high", "low", "near_high", "near_low", bits.alias("distance")).where(F.col("distance") <= radius).distinct()


def edit_robustness(docs: DataFrame, radius: int = RADIUS, every: int = 20) -> DataFrame:
    """How fingerprints react to edits, for every row of ``docs(doc_id, text)``.

    The edited text ends with the beginning of the next document instead of its own last third;
    the next document has the next smaller doc_id, and the largest one follows the smallest.
    ``near_edited`` and ``near_next`` are the shares of bits that the fingerprint has in common
    with the edited text's and with the next document's. ``n_near`` is searched for documents
    whose id is divisible by ``every``: how many documents, itself included, have a fingerprint
    within ``radius``.

    A null text counts as empty and a missing doc_id comes after all others. Rows that share a
    doc_id follow each other by a hash of their texts; equal rows count as one in that order
    and are returned as often as they occur. Other columns are ignored.
    """
    text_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    line = _next_documents(rows)
    n_moved = F.expr("int(n_chars div 3)")
    wanted = line.select(
        F.col("next.id").alias("id"), F.col("next.text_key").alias("text_key"), F.struct("id", "text_key").alias("to"), "n_chars"
    )
    endings = (
        rows.join(wanted, ["id", "text_key"])
        .select("to.id", "to.text_key", "n_chars", F.substring("text", F.lit(1), n_moved).alias("ending"))
        .dropDuplicates(["id", "text_key"])
    )
    start = F.substring("text", F.lit(1), (F.col("n_chars") - n_moved).cast("int"))
    both = rows.join(endings, ["id", "text_key"]).select("id", "text_key", "n_chars", "text", F.concat(start, "ending").alias("edited"))
    texts = both.select(
        "id",
        "text_key",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(
            F.array(*(F.struct(F.lit(c == "edited").alias("is_edited"), F.col(c).alias("text")) for c in ("text", "edited")))
        ).alias("version"),
    )
    keys = ["id", "text_key", "n_chars", "edited_sha256"]
    found = fingerprints(texts.select(*keys, "version.is_edited", "version.text"), [*keys, "is_edited"])
    halves = [
        F.max(F.when(F.col("is_edited") == edited, F.col(half))).alias(prefix + half)
        for edited, prefix in ((False, ""), (True, "edited_"))
        for half in ("high", "low")
    ]
    prints = stored(found.groupBy(*keys).agg(*halves), "fingerprints")
    return _compared(prints, line, radius, every)


def _next_documents(rows: DataFrame) -> DataFrame:
    """(id, text_key, n_chars, copies, next) of all different rows; ``next`` has the id and text_key that follow.

    The ids are dealt out in order, so only the first row of each part has to be known to the part before.
    """
    different = rows.groupBy("id", "text_key").agg(F.count("*").alias("copies"), F.max(F.length("text")).cast("long").alias("n_chars"))
    dealt = stored(
        different.repartitionByRange(F.desc("id"), "text_key").select("*", F.spark_partition_id().alias("part")), "document-order"
    )
    own = Window.partitionBy("part").orderBy(F.desc("id"), "text_key")
    placed = dealt.select("*", F.lead(F.struct("id", "text_key")).over(own).alias("next_here"), F.row_number().over(own).alias("place"))
    parts = Window.orderBy("part")  # one row for each partition
    first = placed.where("place = 1").select("part", F.struct("id", "text_key").alias("first"))
    following = first.select(
        "part", F.coalesce(F.lead("first").over(parts), F.first("first").over(parts)).alias("next_part")
    )
    return stored(
        placed.join(following, "part").select(
            "id", "text_key", "n_chars", "copies", F.coalesce("next_here", "next_part").alias("next")
        ),
        "document-order",
    )


def _compared(prints: DataFrame, line: DataFrame, radius: int, every: int) -> DataFrame:
    own = prints.join(line.select("id", "text_key", "copies", "next"), ["id", "text_key"])
    following = prints.select(
        F.struct("id", "text_key").alias("next"), F.col("high").alias("next_high"), F.col("low").alias("next_low")
    )
    asked = (F.col("id") != _NO_ID) & (F.col("id") % every == 0)
    documents = own.groupBy("high", "low").agg(F.sum("copies").alias("n"))
    near = within_radius(own.where(asked), documents, radius).join(
        documents.select(F.col("high").alias("near_high"), F.col("low").alias("near_low"), "n"), ["near_high", "near_low"]
    )
    counts = near.groupBy("high", "low").agg(F.sum("n").alias("n_near"))
    high, low = F.col("high"), F.col("low")

    def alike(other: str) -> Column:
        return 1 - distance(high, low, F.col(f"{other}_high"), F.col(f"{other}_low")) / BITS

    compared = own.join(following, "next").join(counts, ["high", "low"], "left")
    return compared.select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        _hexadecimal("").alias("fingerprint"),
        _hexadecimal("edited_").alias("edited_fingerprint"),
        alike("edited").alias("near_edited"),
        alike("next").alias("near_next"),
        F.when(asked, F.col("n_near")).alias("n_near"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def _hexadecimal(prefix: str) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(f"{prefix}{half}"), 16, "0") for half in ("high", "low"))))
