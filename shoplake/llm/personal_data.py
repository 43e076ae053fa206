"""Personal data in texts: fixed patterns, and boosted trees that judge lookalikes.

Generous generators propose overlapping spans. The fixed patterns' findings are always
reported and are the labelled examples for gradient-boosted trees over each span's format
and surroundings. Proposals that the trees accept above a calibrated threshold are added.
The trees become a SQL expression, so everything runs in built-in functions where the text
is read.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from shoplake.llm.tables import stored, text_session
from shoplake.llm.textspans import match_spans, running, with_value

#: Kinds in the order in which equal starts are listed; what the trees add comes last.
KINDS = ("email", "ip", "card", "phone", "learned")
#: The fixed patterns. Possessive repeats and the conditions in front keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What is proposed to the trees: words around an at sign, and runs with at least seven digits or dots.
PROPOSALS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "number": r"[+(]?+[0-9](?:[\x20().-]{0,2}+[0-9])++",
}
#: Accepted proposals of the held-back quarter must be right in at least this share.
LEAST_PRECISION = 0.95

#: Characters in front of a proposal that the trees look at.
CONTEXT = 12


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(match, r"\.")
        return F.forall(parts, lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, findings, proposals) of every row, written to the work folder.

    ``proposals`` overlap no finding unless marked ``known``, and carry their features.
    """
    text_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    has = {"email": text.contains("@"), "address": text.contains("@")}
    digits = text.rlike("[0-9]")

    def spans(kind: str, pattern: str, context: int = 0) -> Column:
        return F.coalesce(F.when(has.get(kind, digits), match_spans(text, pattern, context=context)), F.array())

    def findings(kind: str, pattern: str) -> Column:
        valid = F.filter(spans(kind, pattern), lambda s: _valid(kind, s["match"]))
        return F.transform(
            valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        )

    fixed = [findings(kind, pattern) for kind, pattern in PATTERNS.items()]
    proposed = F.concat(*(spans(kind, pattern, CONTEXT) for kind, pattern in PROPOSALS.items()))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.concat(*fixed).alias("findings"),
        F.filter(proposed, lambda s: F.length(s["match"]) >= 7).alias("spans"),
    )
    proposals = F.transform(
        _marked(F.col("spans"), F.col("findings")),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["known"].alias("known"),
            features(s["match"], s["before"]).alias("features"),
        ),
    )
    return stored(found.select("doc_id", "findings", proposals.alias("proposals")), "personal-data")


def _marked(spans: Column, findings: Column) -> Column:
    """``spans`` by end, with ``known`` for those that overlap a finding.

    Both are sorted into one list, where every span comes after the findings that start before
    its end. It overlaps one of them if the farthest of their ends lies behind its start.
    """
    nowhere = F.lit(-1).cast("long")
    events = F.sort_array(
        F.concat(
            F.transform(spans, lambda s: F.struct(s["end"].alias("at"), nowhere.alias("reach"), s.alias("span"))),
            F.transform(findings, lambda f: F.struct(f["start"].alias("at"), f["end"].alias("reach"), F.lit(None).alias("span"))),
        )
    )

    def marked(events: Column) -> Column:
        farthest = running(F.transform(events, lambda e: e["reach"]), F.greatest, nowhere)
        zipped = F.zip_with(events, farthest, lambda e, end: F.struct(e["span"].alias("span"), end.alias("reach")))
        return F.transform(
            F.filter(zipped, lambda e: e["span"].isNotNull()),
            lambda e: F.struct(
                *(e["span"][name].alias(name) for name in ("start", "end", "match", "before")),
                (e["reach"] > e["span"]["start"]).alias("known"),
            ),
        )

    return with_value(events, marked)


def features(match: Column, before: Column) -> Column:
    """Format of a proposed span and the characters before it, as numbers."""

    def count(text: Column, pattern: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{pattern}]", ""))

    groups = F.transform(F.split(match, "[^0-9]+"), F.length)
    columns = [
        F.length(match),
        count(match, "0-9"),
        count(match, "A-Za-z"),
        count(match, "."),
        count(match, "@"),
        count(match, "+"),
        count(match, r"()\x20-"),
        F.array_max(groups),
        F.size(groups),
        count(before, "A-Za-z"),
        count(before, r":=#\""),
        F.endswith(before, F.lit(" ")).cast("int"),
    ]
    return F.array(*(c.cast("double") for c in columns))


def fit_trees(spans: DataFrame) -> tuple[list, float]:
    """Trees (see :func:`tree_margin`) and the least margin with which a proposal is accepted.

    They learn from all proposals to tell those that the patterns confirm from the others. A
    hash of the place holds a quarter back, and the threshold is the lowest that keeps
    LEAST_PRECISION on it; without one, or without examples of both labels, nothing is accepted.
    """
    place = F.xxhash64("doc_id", "p.start", "p.end")
    # Proposals with the same features and label are one row that weighs as much as all of them.
    rows = stored(
        spans.select("doc_id", F.explode("proposals").alias("p"))
        .groupBy(F.col("p.known").cast("double").alias("label"), "p.features", (F.pmod(place, F.lit(4)) == 0).alias("held_back"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")),
        "span-examples",
    )
    labels = {r[0] for r in rows.where("not held_back").select("label").distinct().collect()}
    if len(labels) < 2:
        return [], float("inf")
    training = rows.where("not held_back").select("label", "weight", array_to_vector("features").alias("features"))
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=16, seed=5, weightCol="weight").fit(training)
    weights = model.treeWeights
    trees = [(w, _nodes(t._call_java("rootNode"))) for w, t in zip(weights, model.trees, strict=True)]
    scored = rows.where("held_back").groupBy(tree_margin(trees, F.col("features")).alias("margin"))
    right = total = 0
    threshold = float("inf")
    by_margin = scored.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("total"))
    for row in by_margin.where("margin > 0").orderBy(F.desc("margin")).collect():
        right, total = right + row["right"], total + row["total"]
        if right >= LEAST_PRECISION * total:
            threshold = row["margin"]
    return trees, threshold


def _nodes(node) -> tuple | float:
    """A fitted tree as nested (feature, threshold, left, right) and leaf values."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def tree_margin(trees: list, values: Column) -> Column:
    """Weighted sum of the trees' leaves as a SQL expression; above 0 means more likely than not."""

    def value(node: tuple | float) -> Column:
        if not isinstance(node, tuple):
            return F.lit(float(node))
        feature, threshold, left, right = node
        return F.when(values[feature] <= threshold, value(left)).otherwise(value(right))

    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + weight * value(tree)
    return total


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, findings) for every row of ``docs(doc_id, text)``: struct(kind, start, end) by start.

    Offsets count characters, the end is exclusive. Null texts count as empty; repeated rows are
    returned as often as they occur, and other columns are ignored.
    """
    spans = find_spans(docs)
    trees, threshold = fit_trees(spans)
    accepted = F.transform(
        F.filter("proposals", lambda p: ~p["known"] & (tree_margin(trees, p["features"]) >= threshold)),
        lambda p: F.struct(F.lit("learned").alias("kind"), p["start"].alias("start"), p["end"].alias("end")),
    )
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(
        F.concat("findings", accepted) if trees else F.col("findings"),
        lambda f: F.struct(
            f["start"].alias("start"),
            F.array_position(order, f["kind"]).alias("rank"),
            f["end"].alias("end"),
            f["kind"].alias("kind"),
        ),
    )
    findings = F.transform(
        F.array_sort(ranked), lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))
    )
    return spans.select("doc_id", findings.alias("findings"))
