"""Secrets in texts: fixed patterns, and a small character network for what they miss.

The patterns' findings are always reported. They are also the labelled examples from which
a convolutional network learns to judge every other long token by its characters and the
text on both sides. It looks at a token through overlapping views, and the most suspicious
one decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored, text_session

#: Kinds of findings in the order in which equal starts are listed; the network's come last.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the network judges: long and of key-like characters.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Characters on each side, and of the token between them, that one view shows.
AROUND, INSIDE = 24, 40
VIEW = AROUND + INSIDE + AROUND
#: Characters from one view of a token to the next.
STEP = 20
#: Tokens from which one task learns in a round, about; the tasks' networks are averaged after each.
SHARE = 50_000
ROUNDS = 3
#: Share of the labelled secrets that the threshold must still find.
LEAST_RECALL = 0.98

#: What a network learns.
LEARNED = ("embedding", "filters", "filter_bias", "output", "bias")

_FINDING = "array<struct<kind:string,start:long,end:long>>"


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by start and then in the order of KINDS."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, findings, tokens) of every row, written to the work folder; ``tokens`` are what the network judges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings, tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                own = pattern_findings(text) if text else []
                findings.append([dict(zip(("kind", "start", "end"), f, strict=True)) for f in own])
                tokens.append([_token(text, *m.span(), own) for m in _TOKEN.finditer(text)])
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(findings, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))),
                    pa.array(
                        tokens,
                        pa.list_(
                            pa.struct(
                                {"start": pa.int64(), "end": pa.int64(), "known": pa.bool_(), "shown": pa.int64(), "view": pa.string()}
                            )
                        ),
                    ),
                ],
                ["doc_id", "findings", "tokens"],
            )

    text_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = f"doc_id long, findings {_FINDING}, tokens array<struct<start:long,end:long,known:boolean,shown:long,view:string>>"
    return stored(docs.mapInArrow(run, schema), "secret-candidates")


def _token(text: str, start: int, end: int, findings: list[tuple[str, int, int]]) -> dict:
    """A token with its ``view``, all of it and the text on both sides; ``shown`` is the number of the view of a finding."""
    secret = next((f[1] for f in findings if f[1] < end and start < f[2]), None)
    view = text[max(0, start - AROUND) : start].rjust(AROUND) + text[start : end + AROUND].ljust(end - start + AROUND)
    shown = None if secret is None else min(max(0, secret - start) // STEP, n_views(len(view)) - 1)
    return {"start": start, "end": end, "known": secret is not None, "shown": shown, "view": view.ljust(VIEW)}


def n_views(length: int) -> int:
    """How many views show a token whose whole view has ``length`` characters."""
    return max(1, -(-(length - VIEW) // STEP) + 1)


def token_views(view: str) -> Iterator[str]:
    """The overlapping views, of VIEW characters each, that together show all of a token."""
    for i in range(n_views(len(view))):
        yield view[i * STEP : i * STEP + VIEW].ljust(VIEW)


@dataclass
class CharacterNetwork:
    """Character embedding, one convolution, the strongest response of each filter, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    threshold: float = 2.0
    #: Shares of the held-back secrets, and of the other held-back tokens, that reach the threshold.
    recall: float = 0.0
    false_alarms: float = 0.0
    width: int = 5

    @classmethod
    def untrained(cls, seed: int = 7, size: int = 8, n_filters: int = 24) -> CharacterNetwork:
        random = np.random.default_rng(seed)
        filters = random.normal(0, (cls.width * size) ** -0.5, (cls.width * size, n_filters))
        return cls(random.normal(0, 0.5, (129, size)), filters, np.zeros(n_filters), np.zeros(n_filters), 0.0)

    def _forward(self, codes: np.ndarray):
        embedded = self.embedding[codes]
        n = codes.shape[1] - self.width + 1
        patches = np.concatenate([embedded[:, i : i + n] for i in range(self.width)], 2)
        response = patches @ self.filters + self.filter_bias
        best = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return patches, best, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -50, 50)))

    def probability(self, views: list[str]) -> np.ndarray:
        parts = [self._forward(character_codes(views[i : i + 1000]))[3] for i in range(0, len(views), 1000)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def strongest(self, tokens: list[str]) -> np.ndarray:
        """The highest probability among the views of each token."""
        best = np.zeros(len(tokens))
        views = ((i, view) for i, token in enumerate(tokens) for view in token_views(token))
        while block := list(islice(views, 1000)):
            np.maximum.at(best, [i for i, _ in block], self.probability([view for _, view in block]))
        return best

    def train(self, examples: DataFrame) -> None:
        """Learn from all (place, known, view) rows, in as many tasks as their number asks for.

        In every round each task goes on from the shared network with its own rows, and the mean
        of what the tasks learned, weighted by their rows, is shared next.
        """
        parts = max(1, -(-examples.count() // SHARE))
        dealt = examples.repartition(parts, "place").sortWithinPartitions("place")
        for number in range(ROUNDS if parts > 1 else 1):
            shared = examples.sparkSession.sparkContext.broadcast(self)

            def learn(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
                codes, labels = [], []
                for batch in batches:
                    codes.append(character_codes(batch.column("view").to_pylist()).astype(np.uint8))
                    labels.append(batch.column("known").to_numpy(zero_copy_only=False))
                if codes:
                    network = replace(shared.value)
                    network.learn(np.concatenate(codes), np.concatenate(labels).astype(float), seed=11 + number)
                    weights = np.concatenate([np.ravel(getattr(network, name)) for name in LEARNED])
                    yield pa.record_batch({"n": [sum(map(len, labels))], "weights": pa.array([weights.tolist()])})

            learned = dealt.mapInArrow(learn, "n long, weights array<double>").collect()
            mean = np.average([r.weights for r in learned], axis=0, weights=[r.n for r in learned])
            for name in LEARNED:
                old = np.asarray(getattr(self, name))
                setattr(self, name, mean[: old.size].reshape(old.shape))
                mean = mean[old.size :]
            self.bias = float(self.bias)

    def learn(self, codes: np.ndarray, labels: np.ndarray, least_steps: int = 400, rate: float = 0.01, seed: int = 11) -> None:
        """Adam on the log loss, in an order that the seed gives.

        Every step takes as many examples of either label, and there are enough steps to take each at least once.
        """
        random = np.random.default_rng(seed)
        kinds = [random.permutation(np.flatnonzero(labels == label)) for label in (0, 1)]
        kinds = [kind for kind in kinds if len(kind)]
        half = 64 // len(kinds)
        steps = max(least_steps, *(-(-len(kind) // half) for kind in kinds))
        first, second = ({k: np.zeros_like(getattr(self, k), dtype=float) for k in LEARNED} for _ in range(2))
        rows = np.arange(self.filters.shape[1])
        for step in range(1, steps + 1):
            pick = np.concatenate([kind.take(range((step - 1) * half, step * half), mode="wrap") for kind in kinds])
            patches, best, pooled, p = self._forward(codes[pick])
            error = (p - labels[pick]) / len(pick)
            back = error[:, None] * self.output * (pooled > 0)
            chosen = patches[np.arange(len(pick))[:, None], best]
            gradient = {
                "output": pooled.T @ error,
                "bias": error.sum(),
                "filter_bias": back.sum(0),
                "filters": np.einsum("nf,nfp->pf", back, chosen),
                "embedding": np.zeros_like(self.embedding),
            }
            to_patch = np.einsum("nf,pf->nfp", back, self.filters).reshape(len(pick), len(rows), self.width, -1)
            for i in range(self.width):
                np.add.at(gradient["embedding"], np.take_along_axis(codes[pick], best + i, 1), to_patch[:, :, i])
            for k in LEARNED:
                first[k] = 0.9 * first[k] + 0.1 * gradient[k]
                second[k] = 0.999 * second[k] + 0.001 * gradient[k] ** 2
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                setattr(self, k, getattr(self, k) - rate * change)


def character_codes(views: list[str]) -> np.ndarray:
    """Code points of equally long texts, with everything beyond ASCII as one code."""
    points = np.frombuffer("".join(views).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 128).astype(np.int64).reshape(len(views), VIEW)


def fit_network(candidates: DataFrame) -> CharacterNetwork:
    """Learn from one view of every different token, inside and outside the patterns' findings.

    A quarter is held back and judged as :func:`find_secrets` judges tokens, by the most
    suspicious view of each. The threshold is the highest that still finds LEAST_RECALL of the
    held-back secrets; ``recall`` and ``false_alarms`` say what it does to both kinds. Without
    examples of both labels the network reports nothing.
    """
    examples = _examples(candidates)
    views = F.greatest(F.lit(1), F.ceil((F.length("view") - VIEW) / STEP) + 1)
    at = F.coalesce("shown", F.pmod("place", views)) * STEP + 1
    shown = F.rpad(F.substring("view", at.cast("int"), F.lit(VIEW)), VIEW, " ")
    training = examples.where("not held").select("place", "known", shown.alias("view"))
    network = CharacterNetwork.untrained()
    if training.select("known").distinct().count() < 2:
        return network
    network.train(training)
    shared = examples.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.strongest(batch.column("view").to_pylist())
            yield pa.record_batch({"known": batch.column("known"), "score": pa.array(scores, pa.float64())})

    held = examples.where("held").select("known", "view").mapInArrow(score, "known boolean, score double")
    held = stored(held, "secret-scores")
    secrets = held.where("known")
    if n_secrets := secrets.count():
        missed = int((1 - LEAST_RECALL) * n_secrets)
        network.threshold = secrets.orderBy("score").offset(missed).limit(1).first().score
        reached = (F.col("score") >= network.threshold).cast("double")
        shares = {r.known: r.share for r in held.groupBy("known").agg(F.avg(reached).alias("share")).collect()}
        network.recall, network.false_alarms = shares[True], shares.get(False, 0.0)
    return network


def _examples(candidates: DataFrame) -> DataFrame:
    """(place, known, shown, view, held) of every different token, a quarter of them ``held``."""
    tokens = candidates.select("doc_id", F.explode("tokens").alias("token")).select(
        F.xxhash64("doc_id", "token.start", "token.view").alias("place"), "token.known", "token.shown", "token.view"
    )
    held = F.pmod(F.xxhash64("place"), F.lit(4)) == 3
    return stored(tokens.dropDuplicates(["place"]).withColumn("held", held), "secret-examples")


def find_secrets(candidates: DataFrame, network: CharacterNetwork) -> DataFrame:
    """(doc_id, findings) for every row of :func:`find_candidates`: the patterns' and the network's, by start.

    Offsets count characters, the end is exclusive. Null and empty texts have no findings;
    repeated rows are returned as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = batch.column("findings").to_pylist()
            tokens = batch.column("tokens").to_pylist()
            new = [(i, t) for i, own in enumerate(tokens) for t in own if not t["known"]]
            for (i, token), p in zip(new, network.strongest([t["view"] for _, t in new]), strict=True):
                if p >= network.threshold:
                    findings[i].append({"kind": "learned", "start": token["start"], "end": token["end"]})
            for own in findings:
                own.sort(key=lambda f: (f["start"], KINDS.index(f["kind"])))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(findings, batch.schema.field("findings").type)], ["doc_id", "findings"]
            )

    return candidates.mapInArrow(run, f"doc_id long, findings {_FINDING}")
