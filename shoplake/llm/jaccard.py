"""Near-duplicate groups: an exact Jaccard self-join over word shingles.

1. Documents with equal shingle sets form one class; only its first document goes on.
2. Two sets that are similar enough share one of their rarest shingles. Documents are
   grouped by those shingles, and pairs that a length or histogram bound rules out are
   dropped without seeing the sets. What remains connected is a family.
3. Within a family a T-occurrence search finds the real links: short inverted lists
   are merged through a heap, long ones are only probed for the candidates (DivideSkip).

Which shingles count as frequent only sets the order in which they are tried, never the
result. In shingle lists and families larger than a block, every block is first compared with
one of them. What this leaves apart is compared block against block, so a family of near
copies costs rows in proportion to its size.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import wordhash
from shoplake.llm.components import connected_components, with_lowest
from shoplake.llm.tables import by_group, row_key, stored, text_session, with_key_in, without

#: Shingles that are counted together before rare ones are forgotten (memory of a task).
COUNTED_TOGETHER = 2_000_000
#: Most frequent shingles that every task gets, 8 bytes each; others are tried in hash order.
FREQUENT_SHINGLES = 200_000
#: Documents of one shingle's list in one block.
LIST_DOCUMENTS = 2048
#: Member lists that a task remembers, so as not to compare the same documents again.
SEEN_LISTS = 500_000
#: Documents of a family in one block.
BLOCK_DOCUMENTS = 512


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle. Two documents are linked when their sets' intersection is
    at least ``percent`` per cent of the union; ``component_id`` is the smallest doc_id
    reachable over links. A null or empty text has an empty set and links with nothing. A row
    without doc_id gets the component of its set's class, or null when no row of it has one.
    Repeated rows are returned as often as they occur, different texts may share a doc_id, and
    other columns of ``docs`` are ignored.
    """
    return _grouped(docs, shingle, percent).drop("text_key")


def one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of every near-duplicate group; rows without doc_id stay.

    Rows that share a doc_id are told apart by their texts. If several of a group share its smallest one, all of these stay.
    """
    return without(docs, _grouped(docs, shingle, percent).where("doc_id != component_id"), row_key(docs))


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` with the ``text_key`` of every row."""
    text_session(docs.sparkSession)
    docs = docs.select(*(value.alias(name) for name, value in row_key(docs).items()), "text")
    frequent = frequent_shingles(docs, shingle)
    profile = stored(
        docs.mapInArrow(
            _profiles(shingle, percent, docs.sparkSession.sparkContext.broadcast(frequent)),
            "doc_id long, text_key long, n_shingles long, set_key binary, histogram binary, rarest array<long>",
        ),
        "shingle-profiles",
    )
    described = F.struct("text_key", "n_shingles", "histogram", "rarest")
    classes = (
        profile.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by(described, "doc_id").alias("first"))
        .select("set_key", "doc_id", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    # Stored, so that a class keeps its number and its first document.
    classes = stored(classes, "shingle-sets")
    firsts = classes.where("doc_id is not null")
    links = _links(docs, firsts, _families(firsts, percent), shingle, percent)
    labelled = classes.join(connected_components(links), "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("a"), F.col("doc_id").alias("b")
    )
    smallest = with_lowest(labelled).select("set_key", F.col("low").alias("component_id"))
    return profile.join(smallest, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order."""
    for words in wordhash.words(column, wordhash.NOT_SPACE):
        grams = wordhash.windows(words.hashes, shingle)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - start >= shingle:
                yield np.unique(grams[start : end - shingle + 1])
            else:
                yield wordhash.windows(words.hashes[start:end], end - start) if end > start else grams[:0]


def required_overlap(n: np.ndarray | int, m: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest intersection with which sets of ``n`` and ``m`` items are linked."""
    return -(-percent * (n + m) // (100 + percent))


def frequent_shingles(docs: DataFrame, shingle: int) -> np.ndarray:
    """The most frequent shingles of all documents, rarest first (at most FREQUENT_SHINGLES)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for grams in shingle_sets(batch.column("text"), shingle):
                held.append(grams)
                size += len(grams)
            if size >= COUNTED_TOGETHER:
                yield _repeated(held)
                held, size = [], 0
        if held:
            yield _repeated(held)

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).collect()
    return np.array([r["shingle"] for r in reversed(top)], dtype=np.int64).view(np.uint64)


def _repeated(held: list[np.ndarray]) -> pa.RecordBatch:
    grams, counts = np.unique(np.concatenate(held), return_counts=True)
    often = counts >= 4
    return pa.record_batch({"shingle": grams[often].view(np.int64), "n": counts[often].astype(np.int64)})


def _profiles(shingle: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.argsort(frequent.value)
        known = frequent.value[rank]
        for batch in batches:
            sizes, keys, bins, rarest = [], [], [], []
            for grams in shingle_sets(batch.column("text"), shingle):
                n = len(grams)
                sizes.append(n)
                keys.append(_set_key(grams))
                bins.append(histogram(grams))
                rarest.append(_rarest(grams, n + percent * n // -100 + 1 if n else 0, known, rank))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_key": batch.column("text_key"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "histogram": pa.array(bins, pa.binary()),
                    "rarest": pa.array(rarest, pa.list_(pa.int64())),
                }
            )

    return run


def _rarest(grams: np.ndarray, size: int, known: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first ``size`` shingles in the order (frequency rank, hash)."""
    if len(known) and size:
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        place = np.where(known[at] == grams, rank[at] + 1, 0)
        if place.any():
            grams = grams[np.argsort(place, kind="stable")]
    return grams[:size].view(np.int64)


def _set_key(grams: np.ndarray) -> bytes:
    """A 128-bit hash of a set, from two independent sums over its items."""
    other = wordhash.mix(grams + np.uint64(0x632BE59BD9B4E019))
    return np.array([grams.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()


def histogram(grams: np.ndarray) -> bytes:
    """Counts of a set's items by their low bits, about eight items to a bin, cut off at 255."""
    n_bins = max(32, 1 << (len(grams) // 8).bit_length())
    counts = np.bincount((grams & np.uint64(n_bins - 1)).astype(np.int64), minlength=n_bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


class Histograms:
    """Histograms of sets, each compared at the finer resolution that both sides have."""

    def __init__(self, counts: list[np.ndarray]):
        self.counts = counts
        widths = np.array([len(c) for c in counts])
        self.width, self.place = widths, np.zeros(len(counts), np.int64)
        self.levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            self.place[own] = np.arange(len(own))
            full = np.stack([counts[i] for i in own]).astype(np.int16)
            self.levels[width] = full, full[:, : width // 2] + full[:, width // 2 :]

    def distances(self, at: int, others: np.ndarray) -> np.ndarray:
        """At least how many items lie in only one of the two sets; 0 if sizes differ too much to tell."""
        found = np.zeros(len(others), np.int64)
        width = int(self.width[at])
        full, half = (level[self.place[at]] for level in self.levels[width])
        for other, level, own in ((width, 0, full), (2 * width, 1, full), (width // 2, 0, half)):
            same = self.width[others] == other
            if same.any():
                found[same] = np.abs(self.levels[other][level][self.place[others[same]]] - own).sum(1, dtype=np.int64)
        return found


def _families(firsts: DataFrame, percent: int) -> DataFrame:
    """(node, group) of the documents that length and histogram cannot tell apart."""
    postings = firsts.select("node", F.explode("rarest").alias("group"))
    described = firsts.select("node", "n_shingles", "histogram")

    def search(dealt: DataFrame) -> DataFrame:
        return (
            dealt.select("node", F.explode("tasks").alias("task"))
            .join(described, "node")
            .repartition("task")
            .sortWithinPartitions("task")
            .mapInArrow(_likely(percent), "a long, b long")
        )

    likely = linked_in_blocks(postings, LIST_DOCUMENTS, search)
    return stored(connected_components(likely).withColumnRenamed("component", "group"), "families")


def linked_in_blocks(members: DataFrame, size: int, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) within the groups of ``members(node, group)``, enough to connect all that is connected.

    ``search`` gets (node, tasks) and returns links between nodes that share a task; a task has about
    2 * ``size`` nodes at most. A group of one block is one task. In a larger one, each block is first
    searched together with the group's first block. Nodes that then lie outside the group's
    largest component are searched against each other and against that component.
    """
    of_group = Window.partitionBy("group")
    # Counted where they are dealt to, so that each member is sent once. Only groups with pairs are stored.
    counted = members.select(
        "node", "group", F.count("*").over(of_group).alias("count"), F.bit_xor(F.xxhash64("node")).over(of_group).alias("alike")
    ).where("count > 1")
    members = stored(counted.select("node", "group", "alike", _blocks(F.col("count"), size).alias("n_blocks")), "groups")
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    # Groups with the same nodes are one task: near copies share many groups.
    tasks = (
        F.when(F.col("n_blocks") == 1, F.array("alike"))
        .when(block > 0, F.array(F.xxhash64("group", block)))
        .otherwise(F.transform(_numbers(1, "n_blocks"), lambda other: F.xxhash64("group", other)))
    )
    links = stored(search(members.select("node", tasks.alias("tasks")).repartition("node").distinct()), "links")
    large = members.where("n_blocks > 1").select("node", "group")
    if large.isEmpty():
        return links
    placed = stored(
        large.join(connected_components(links), "node", "left")
        .select("node", "group", F.coalesce("component", "node").alias("component")),
        "placed",
    )
    apart = stored(_apart(placed, size), "apart")
    if apart.isEmpty():
        return links
    return links.union(search(_remaining_tasks(placed, apart)))


def _blocks(count: F.Column, size: int) -> F.Column:
    return F.ceil(count / size).cast("long")


def _numbers(first: int, end: str) -> F.Column:
    """The numbers from ``first`` up to the value of column ``end``, without it."""
    return F.sequence(F.lit(first).cast("long"), F.col(end) - 1)


def _apart(placed: DataFrame, size: int) -> DataFrame:
    """(group, main, main_blocks, rest_blocks) of the groups with nodes outside their largest component."""
    return (
        placed.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max_by("component", "count").alias("main"), F.max("count").alias("n_main"), F.sum("count").alias("n"))
        .where("n > n_main")
        .select(
            "group",
            "main",
            _blocks(F.col("n_main"), size).alias("main_blocks"),
            _blocks(F.col("n") - F.col("n_main"), size).alias("rest_blocks"),
        )
    )


def _remaining_tasks(placed: DataFrame, apart: DataFrame) -> DataFrame:
    """(node, tasks): every two nodes of a group share a task, unless both are in its largest component."""
    in_main = F.pmod(F.xxhash64("node"), F.col("main_blocks"))
    in_rest = F.pmod(F.xxhash64("node"), F.col("rest_blocks"))

    def across(rest: F.Column, main: F.Column) -> F.Column:
        return F.xxhash64("group", rest, main, F.lit("main"))

    with_rest = F.transform(
        _numbers(0, "rest_blocks"), lambda other: F.xxhash64("group", F.least(in_rest, other), F.greatest(in_rest, other))
    )
    with_main = F.transform(_numbers(0, "main_blocks"), lambda main: across(in_rest, main))
    of_main = F.transform(_numbers(0, "rest_blocks"), lambda rest: across(rest, in_main))
    tasks = F.when(F.col("component") == F.col("main"), of_main).otherwise(F.concat(with_rest, with_main))
    return placed.join(apart, "group").select("node", tasks.alias("tasks"))


def _likely(percent: int):
    """Stars (a, b) over the documents of one task that the bounds leave connected; rows come sorted by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tasks = batch.column("task").to_numpy()
            last = int(np.searchsorted(tasks, tasks[-1]))
            if held and (last or held[-1].column("task")[0].as_py() != tasks[-1]):
                yield _connected([*held, batch.slice(0, last)], seen, percent)
                held = []
            elif last:
                yield _connected([batch.slice(0, last)], seen, percent)
            held.append(batch.slice(last))
        if held:
            yield _connected(held, seen, percent)

    return run


def _connected(rows: list[pa.RecordBatch], seen: set[bytes], percent: int) -> pa.RecordBatch:
    """The stars of complete tasks; ``seen`` holds digests of member lists that need no second look."""
    table = pa.Table.from_batches(rows)
    ids, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
    bins = table.column("histogram").combine_chunks()
    tasks = table.column("task").to_numpy()
    order = np.lexsort((ids, tasks))
    if len(seen) > SEEN_LISTS:
        seen.clear()
    a, b = [], []
    for members in np.split(order, np.flatnonzero(np.diff(tasks[order])) + 1):
        if len(members) < 2 or (key := hashlib.blake2b(ids[members].tobytes(), digest_size=16).digest()) in seen:
            continue
        seen.add(key)
        for star in _stars(members, sizes, bins, percent):
            a += [int(ids[star[0]])] * (len(star) - 1)
            b += ids[star[1:]].tolist()
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _stars(members: np.ndarray, sizes: np.ndarray, bins: pa.Array, percent: int) -> Iterator[list[int]]:
    """Connected groups of ``members`` under the bounds; each member is only compared with those not yet reached."""
    histograms = Histograms([np.frombuffer(bins[int(i)].as_buffer(), np.uint8) for i in members])
    n = sizes[members]
    open_ = np.arange(len(members))
    while len(open_):
        star, frontier, open_ = [open_[0]], [open_[0]], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            total = n[at] + n[open_]
            spare = total - 2 * required_overlap(n[at], n[open_], percent)
            fits = np.abs(n[at] - n[open_]) <= spare
            fits[fits] = histograms.distances(at, open_[fits]) <= spare[fits]
            star += open_[fits].tolist()
            frontier += open_[fits].tolist()
            open_ = open_[~fits]
        if len(star) > 1:
            yield [int(members[i]) for i in star]


def _links(docs: DataFrame, firsts: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Verified links (a, b), enough of them to connect every component."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.view(np.int64) for g in shingle_sets(batch.column("text"), shingle)]
            yield pa.record_batch(
                [batch.column("node"), batch.column("tasks"), pa.array(grams, pa.list_(pa.int64()))],
                names=["node", "tasks", "grams"],
            )

    def search(dealt: DataFrame) -> DataFrame:
        rows = stored(firsts.select("node", "doc_id", "text_key").join(dealt, "node"), "family-members")
        return (
            with_key_in(docs, rows, "text_key")
            .join(rows, ["doc_id", "text_key"])
            .select("node", "tasks", "text")
            .mapInArrow(sets, "node long, tasks array<long>, grams array<long>")
            .select("node", "grams", F.explode("tasks").alias("task"))
            .repartition("task")
            .sortWithinPartitions("task", "node")
            .mapInArrow(by_group("task", lambda group: _search(group, percent)), "a long, b long")
        )

    return linked_in_blocks(families, BLOCK_DOCUMENTS, search)


def _search(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    ids = group.column("node").to_numpy()
    index = ListIndex([np.asarray(s.values, dtype=np.int64) for s in group.column("grams").combine_chunks()])
    a, b = [], []
    open_ = np.ones(len(ids), dtype=bool)
    for first in range(len(ids)):
        frontier = [first] if open_[first] else []
        open_[first] = False
        while frontier and open_.any():
            at = frontier.pop()
            found = index.search(at, open_, percent)
            open_[found] = False
            frontier += found.tolist()
            a += [int(ids[at])] * len(found)
            b += ids[found].tolist()
    yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


class ListIndex:
    """Inverted lists over a block of sets, searched for sets with enough items in common."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        items = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        values, lists = np.unique(items, return_inverse=True)
        owners = np.repeat(np.arange(self.n), self.sizes)
        #: List number times n plus owner, ascending: every inverted list is a sorted run.
        self.postings = np.sort(lists * self.n + owners)
        self.starts = np.searchsorted(self.postings, np.arange(len(values) + 1) * self.n)
        self.lists_of = np.split(lists, np.cumsum(self.sizes)[:-1])

    def search(self, query: int, allowed: np.ndarray, percent: int) -> np.ndarray:
        """The allowed sets linked with ``query``.

        A linked set lies in at least ``least`` of the query's lists. With the longest
        ``least - 1`` lists set aside, it must still turn up in one of the short lists.
        """
        lists = self.lists_of[query]
        least = int(-(-percent * len(lists) // 100))
        if not least:
            return np.zeros(0, np.int64)
        lengths = self.starts[lists + 1] - self.starts[lists]
        by_length = lists[np.argsort(lengths, kind="stable")]
        short, long = by_length[: len(lists) - least + 1], by_length[len(lists) - least + 1 :]
        runs = (self.postings[self.starts[i] : self.starts[i + 1]] - i * self.n for i in short.tolist())
        open_runs = [run for run in (r[allowed[r]].tolist() for r in runs) if run]
        merged = np.zeros(self.n, np.int64)
        for owner, places in groupby(heapq.merge(*open_runs)):
            merged[owner] = sum(1 for _ in places)
        needed = required_overlap(len(lists), self.sizes, percent)
        found = np.flatnonzero((merged > 0) & (merged + len(long) >= needed))
        for i in range(0, len(long), 64):
            if not len(found):
                break
            wanted = long[i : i + 64, None] * self.n + found
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            merged[found] += (self.postings[at] == wanted).sum(0)
            found = found[merged[found] + max(0, len(long) - i - 64) >= needed[found]]
        return found
