"""Decision trees over sparse term weights, grown level by level.

A document costs only its own terms at each level, so neither memory nor time
grows with documents times vocabulary. Each task counts, for the nodes that
are still open, how often a term's weight falls into a bin per class; what a
document lacks follows from the node's total. The counts are then dealt by
node and term, and each node takes the split of greatest gain in Gini
impurity. Nodes with few documents are finished by one task each. The result
is saved and loaded as MLlib's own model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.operators.tasks import ship_by_value

# A bin's number takes the lowest bits of a code, the term's number the others.
BIN_BITS = 5
MAX_BINS = 1 << BIN_BITS
# Below this, a node's impurity counts as none.
PURE = 2.0**-52
# Documents of a node that one task finishes by itself.
TASK_DOCUMENTS = 20_000


def thresholds(values: np.ndarray, counts: np.ndarray, documents: int, bins: int = MAX_BINS) -> list[float]:
    """Where to cut one term's weights into at most ``bins`` bins of about equal size.

    ``values`` holds the distinct weights above 0 in ascending order and
    ``counts`` their documents; all other documents have the weight 0.
    """
    bins = min(bins, documents)
    absent = documents - int(counts.sum())
    if absent > 0:
        values, counts = np.append(0.0, values), np.append(absent, counts)
    between = (values[:-1] + values[1:]) / 2
    if len(between) < bins:
        return between.tolist()
    stride = documents / bins
    cuts, target, passed = [], stride, float(counts[0])
    for i in range(1, len(values)):
        before, passed = passed, passed + float(counts[i])
        if abs(before - target) < abs(passed - target):
            cuts.append(float(between[i - 1]))
            target += stride
    return cuts


def term_thresholds(docs: DataFrame, documents: int) -> dict[int, list[float]]:
    """The thresholds of every term that has any; as large as the vocabulary, which is capped."""
    ship_by_value()
    entries = docs.select(F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")).where("weight > 0")
    counted = entries.groupBy("term", "weight").agg(F.count(F.lit(1)).alias("n"))
    by_term = counted.groupBy("term").agg(F.sort_array(F.collect_list(F.struct("weight", "n"))).alias("held"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("held")
            weights, counts = (held.flatten().field(name).to_numpy() for name in ("weight", "n"))
            ends = np.append(0, np.cumsum(held.value_lengths().to_numpy()))
            cuts = [thresholds(weights[a:b], counts[a:b], documents) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("term"), pa.array(cuts, pa.list_(pa.float64()))], ["term", "cuts"])

    found = by_term.mapInArrow(cut, "term int, cuts array<double>").where(F.size("cuts") > 0)
    return {r.term: r.cuts for r in found.collect()}


@dataclass
class Tree:
    """Nodes by number, the root first; ``term`` is -1 where a node has no split."""

    counts: list[np.ndarray]
    term: list[int] = field(default_factory=lambda: [-1])
    bin: list[int] = field(default_factory=lambda: [-1])
    gain: list[float] = field(default_factory=lambda: [-1.0])
    left: list[int] = field(default_factory=lambda: [-1])

    def split(self, node: int, term: int, cut: int, gain: float, left: np.ndarray) -> list[int]:
        """Split ``node`` and return both children; the right one follows the left one."""
        self.term[node], self.bin[node], self.gain[node], self.left[node] = term, cut, gain, len(self.term)
        for counts in (left, self.counts[node] - left):
            self.counts.append(counts)
            for column, none in ((self.term, -1), (self.bin, -1), (self.gain, -1.0), (self.left, -1)):
                column.append(none)
        return [self.left[node], self.left[node] + 1]

    def split_all(self, frontier: list[int], best: Iterable[tuple]) -> list[int]:
        """Split the nodes at the given places of ``frontier``; returns all their children."""
        return [
            child
            for slot, gain, term, cut, left in best
            for child in self.split(frontier[slot], int(term), int(cut), float(gain), np.asarray(left))
        ]

    def impure(self, nodes: list[int]) -> list[int]:
        return [node for node in nodes if gini(self.counts[node][None])[0] >= PURE]

    def slots(self, frontier: list[int]) -> np.ndarray:
        """Each node's place in ``frontier``, or -1."""
        slot = np.full(len(self.term), -1)
        slot[frontier] = np.arange(len(frontier))
        return slot

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self.term), np.array(self.bin), np.array(self.left)


def gini(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of each row of class counts."""
    total = np.maximum(counts.sum(axis=1), 1).astype(float)
    impurity = np.ones(len(counts))
    for k in range(counts.shape[1]):
        share = counts[:, k] / total
        impurity -= share * share
    return impurity


def _codes(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where each document's codes start, and all codes one after another."""
    column = batch.column("codes")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.append(0, np.cumsum(column.value_lengths().to_numpy())), column.flatten().to_numpy().astype(np.int64)


def reached(starts: np.ndarray, codes: np.ndarray, term: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The node without a split that each document falls to.

    ``codes`` holds the documents' codes one after another, ascending in each;
    document i's begin at ``starts[i]``. The other arrays describe the tree.
    """
    documents = len(starts) - 1
    places = (np.repeat(np.arange(documents), np.diff(starts)) << 32) | codes
    places = np.append(places, np.iinfo(np.int64).max)
    node, moving = np.zeros(documents, np.int64), np.arange(documents)
    while True:
        moving = moving[term[node[moving]] >= 0]
        if not len(moving):
            return node
        at = node[moving]
        wanted = (moving << 32) | (term[at] << BIN_BITS)
        found = places[np.searchsorted(places, wanted)]
        held = np.where(found >> BIN_BITS == wanted >> BIN_BITS, found & (MAX_BINS - 1), 0)
        node[moving] = left[at] + (held > cut[at])


def count_bins(batch: pa.RecordBatch | pa.Table, tree: tuple, slot: np.ndarray, terms: int, classes: int) -> np.ndarray:
    """One number per document and term of an open node, made of node, term, bin and class."""
    starts, codes = _codes(batch)
    at = slot[reached(starts, codes, *tree)]
    base, label = (np.repeat(column, np.diff(starts)) for column in (at, batch.column("label").to_numpy()))
    is_open = base >= 0
    return ((((base * terms) << BIN_BITS) + codes) * classes + label)[is_open]


def best_splits(key: np.ndarray, n: np.ndarray, totals: np.ndarray, splits: np.ndarray) -> dict[str, np.ndarray]:
    """The split of greatest gain for each node that has one, from ``n`` documents for each ``key`` of ``count_bins``.

    ``totals`` holds the nodes' documents by class, ``splits`` the number of each term's thresholds.
    """
    classes = totals.shape[1]
    binned = key // classes
    # Each term of a node has a row for bin 0, where documents without the term belong.
    rows, place = np.unique(np.append(binned, binned >> BIN_BITS << BIN_BITS), return_inverse=True)
    counts = np.bincount(place[: len(key)] * classes + key % classes, n, len(rows) * classes).astype(np.int64).reshape(-1, classes)
    first = np.flatnonzero(rows & (MAX_BINS - 1) == 0)
    slot, term = np.divmod(rows >> BIN_BITS, len(splits))
    if len(rows):
        counts[first] += totals[slot[first]] - np.add.reduceat(counts, first)
    upto = np.cumsum(counts, axis=0)
    before = np.append(np.zeros((1, classes), np.int64), upto, axis=0)[first]
    left = upto - np.repeat(before, np.diff(np.append(first, len(rows))), axis=0)
    right = totals[slot] - left
    n_left, n_right = left.sum(axis=1), right.sum(axis=1)
    total = (n_left + n_right).astype(float)
    gain = gini(totals)[slot] - n_left / total * gini(left) - n_right / total * gini(right)
    cut = rows & (MAX_BINS - 1)
    gain[(cut >= splits[term]) | (n_left == 0) | (n_right == 0)] = 0.0
    useful = np.flatnonzero(gain > 0)
    order = useful[np.lexsort((useful, -gain[useful], slot[useful]))]
    best = order[np.unique(slot[order], return_index=True)[1]]
    return {"slot": slot[best], "gain": gain[best], "term": term[best], "cut": cut[best], "left": left[best]}


def grow_here(docs: pa.Table, counts: np.ndarray, splits: np.ndarray, max_depth: int) -> Tree:
    """The tree of so few documents that one task can hold them."""
    tree, frontier = Tree([counts]), [0]
    for _ in range(max_depth):
        frontier = tree.impure(frontier)
        if not frontier:
            break
        keys = count_bins(docs, tree.arrays(), tree.slots(frontier), len(splits), len(counts))
        best = best_splits(*np.unique(keys, return_counts=True), np.array([tree.counts[node] for node in frontier]), splits)
        frontier = tree.split_all(frontier, zip(*best.values()))
    return tree


def _best_in_cluster(docs: DataFrame, tree: Tree, frontier: list[int], splits: np.ndarray, partitions: int) -> list[tuple]:
    """The best splits of the nodes in ``frontier``: ``(slot, gain, term, cut, left)``."""
    classes = len(tree.counts[0])
    state = docs.sparkSession.sparkContext.broadcast(
        (tree.arrays(), tree.slots(frontier), np.array([tree.counts[node] for node in frontier]), splits)
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, slot, _, splits = state.value
        keys = [count_bins(batch, arrays, slot, len(splits), classes) for batch in batches]
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(np.concatenate(keys), return_counts=True)], ["key", "n"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, totals, splits = state.value
        parts = [(batch.column("key").to_numpy(), batch.column("n").to_numpy()) for batch in batches]
        if parts:
            best = best_splits(*(np.concatenate(column) for column in zip(*parts)), totals, splits)
            left = pa.array(best.pop("left").tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, best.values()), left], [*best, "left"])

    dealt = docs.mapInArrow(count, "key bigint, n bigint").repartition(partitions, F.expr(f"key div {classes << BIN_BITS}"))
    found = dealt.mapInArrow(choose, "slot bigint, gain double, term bigint, cut bigint, left array<bigint>")
    order = F.struct("gain", -F.col("term"), -F.col("cut"))
    best = found.groupBy("slot").agg(F.max_by(F.struct("gain", "term", "cut", "left"), order).alias("b")).select("slot", "b.*")
    return sorted(best.collect())


def _finish(docs: DataFrame, tree: Tree, small: dict[int, int], splits: np.ndarray) -> None:
    """Grow the ``small`` nodes, given with the levels left to them, each in one task."""
    is_small = np.isin(np.arange(len(tree.term)), list(small))
    state = docs.sparkSession.sparkContext.broadcast((tree.arrays(), is_small, tree.counts, small, splits))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, is_small = state.value[:2]
        for batch in batches:
            node = reached(*_codes(batch), *arrays)
            yield pa.RecordBatch.from_arrays([pa.array(node), *batch.columns], ["node", *batch.schema.names]).filter(pa.array(is_small[node]))

    def grow(table: pa.Table) -> pa.Table:
        _, _, counts, levels, splits = state.value
        node = table.column("node")[0].as_py()
        grown = grow_here(table.combine_chunks(), counts[node], splits, levels[node])
        columns = [[c] for c in (node, grown.term, grown.bin, grown.gain, grown.left, [c.tolist() for c in grown.counts])]
        return pa.table(dict(zip(["node", "term", "cut", "gain", "left", "counts"], columns)))

    schema = "node bigint, term array<bigint>, cut array<bigint>, gain array<double>, left array<bigint>, counts array<array<bigint>>"
    placed = docs.mapInArrow(place, "node bigint, codes array<int>, label int")
    for r in sorted(placed.groupBy("node").applyInArrow(grow, schema).collect()):
        numbers = {0: r.node}
        for node, term in enumerate(r.term):
            if term >= 0:
                a = r.left[node]
                numbers[a], numbers[a + 1] = tree.split(numbers[node], term, r.cut[node], r.gain[node], np.array(r.counts[a]))


def grow_tree(
    docs: DataFrame, counts: np.ndarray, splits: np.ndarray, max_depth: int, partitions: int, task_documents: int = TASK_DOCUMENTS
) -> Tree:
    """Grow a tree over ``docs``, which hold ``codes`` and a ``label``.

    ``counts`` are the documents of each class, ``splits`` the number of each
    term's thresholds. Of equal gains the smaller term wins, then the lower
    threshold. Nodes of up to ``task_documents`` are left to single tasks.
    """
    ship_by_value()
    tree, frontier, small = Tree([counts]), [0], {}
    for depth in range(max_depth):
        frontier = tree.impure(frontier)
        small |= {node: max_depth - depth for node in frontier if tree.counts[node].sum() <= task_documents}
        frontier = [node for node in frontier if node not in small]
        if not frontier:
            break
        frontier = tree.split_all(frontier, _best_in_cluster(docs, tree, frontier, splits, partitions))
    if small:
        _finish(docs, tree, small, splits)
    return tree


NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, split struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
)


def node_rows(tree: Tree, cuts: dict[int, list[float]]) -> list[tuple]:
    """The tree's nodes as MLlib saves them, numbered from the root down, left before right.

    Two leaves of one parent that predict the same class are merged.
    """
    predicted = [int(np.argmax(counts)) for counts in tree.counts]
    leaf = [term < 0 for term in tree.term]
    for node in reversed(range(len(leaf))):
        if not leaf[node]:
            a = tree.left[node]
            if leaf[a] and leaf[a + 1] and predicted[a] == predicted[a + 1]:
                leaf[node], predicted[node] = True, predicted[a]
    impurity = gini(np.array(tree.counts)).tolist()
    order, waiting = {}, [0]
    while waiting:
        node = waiting.pop()
        order[node] = len(order)
        if not leaf[node]:
            waiting += [tree.left[node] + 1, tree.left[node]]
    rows = []
    for node, number in order.items():
        counts = tree.counts[node]
        stats = (number, float(predicted[node]), impurity[node], [float(n) for n in counts], int(counts.sum()))
        if leaf[node]:
            rows.append((*stats, -1.0, -1, -1, (-1, [], -1)))
        else:
            a, term = tree.left[node], tree.term[node]
            rows.append((*stats, tree.gain[node], order[a], order[a + 1], (term, [cuts[term][tree.bin[node]]], -1)))
    return rows


def save_decision_tree(
    estimator: DecisionTreeClassifier, train: DataFrame, path: str, partitions: int, task_documents: int = TASK_DOCUMENTS
) -> None:
    """Fit the tree that ``estimator`` describes on ``train`` and save it as an MLlib model at the new folder ``path``.

    The tree is the one that MLlib would grow from the same thresholds, which
    MLlib takes from a sample where there are over 10,000 documents. Takes
    sparse vectors without negative entries, ``MAX_BINS`` bins and Gini impurity.
    """
    if estimator.getMaxBins() != MAX_BINS or estimator.getImpurity() != "gini":
        raise ValueError(f"only trees with {MAX_BINS} bins and Gini impurity are supported")
    spark, vector = train.sparkSession, F.unwrap_udt(estimator.getFeaturesCol())
    label = F.col(estimator.getLabelCol()).cast("int").alias("label")
    docs = train.select(vector["indices"].alias("terms"), vector["values"].alias("weights"), label)
    terms = train.select(vector["size"]).first()[0]
    by_label = {r.label: r["count"] for r in docs.groupBy("label").count().collect()}
    counts = np.array([by_label.get(k, 0) for k in range(max(by_label) + 1)])
    cuts = term_thresholds(docs, int(counts.sum()))
    splits = np.zeros(terms, np.int64)
    splits[list(cuts)] = [len(c) for c in cuts.values()]
    shared = spark.sparkContext.broadcast(cuts)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(sorted(shared.value), np.int64)
        ends = np.append(0, np.cumsum([len(shared.value[t]) for t in names])).astype(np.int64)
        flat = np.concatenate([shared.value[t] for t in names]) if len(names) else np.array([])
        for batch in batches:
            column = batch.column("terms")
            term, weight = column.flatten().to_numpy().astype(np.int64), batch.column("weights").flatten().to_numpy()
            bins = np.zeros(len(term), np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, term), len(names) - 1)
                first, end = ends[at], np.where(names[at] == term, ends[at + 1], ends[at])
                for i in range(MAX_BINS - 1):
                    place = first + i
                    above = place < end
                    if not above.any():
                        break
                    bins += above & (weight > flat[np.minimum(place, len(flat) - 1)])
            codes = pa.array(((term << BIN_BITS) | bins).astype(np.int32))
            offsets = pa.array(np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, codes), batch.column("label")], ["codes", "label"])

    coded = docs.mapInArrow(encode, "codes array<int>, label int").persist()
    try:
        tree = grow_tree(coded, counts, splits, estimator.getMaxDepth(), partitions, task_documents)
    finally:
        coded.unpersist()
    # MLlib writes the model's description, here of a fit on one empty document per class; the nodes take its place.
    rows = [(Vectors.sparse(terms, {}), float(k)) for k in range(len(counts))]
    empty = spark.createDataFrame(rows, [estimator.getFeaturesCol(), estimator.getLabelCol()])
    estimator.fit(empty).write().save(path)
    spark.createDataFrame(node_rows(tree, cuts), NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
