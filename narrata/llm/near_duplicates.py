"""Near-duplicate documents by chosen-path set similarity join.

Documents are sets of word shingles. Each of several independent trees sends
a document down branches named by minwise values of its set, so similar sets
stay together and others part. In every node all documents are compared with
one of them. Where some stay apart, nodes of up to ``MEDIUM_NODE`` documents are
compared exhaustively; in larger ones all go down further branches, named by
tokens that set them apart from the central one. What a few branchings can't
part is compared exhaustively too, in cells of bounded size. Every link is
confirmed on the full sets.
Documents already known to be connected are not compared again, which keeps a
group of thousands of copies linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.scratch import discard, saved
from narrata.llm.slices import lists, mix, shingle_sets, text_slices

# Each tree branches twice before its nodes are looked at, by two values of its own.
TREES = 16
VALUES = 2 * TREES
# Documents in a node whose pairs are joined one by one, and in one that a single task compares.
SMALL_NODE = 64
MEDIUM_NODE = 1024
# Shingles that one task holds for its comparison, about; longer documents are dealt to more cells.
CELL_SHINGLES = 8_000_000
# Branchings of nodes that are larger still. What is left then is compared exhaustively, whatever its size.
DEPTH = 3
# Members of a large node that its centre is chosen from, about.
SAMPLE = 32
# Shingles that are compared at once.
COLUMNS = 4096
# Fewest equal minwise values of a pair that is worth an exact comparison. At a similarity of 0.8 a pair
# has fewer with a probability below 0.0000001.
LEAST_EQUAL = 12

_SEEDS = mix(np.arange(101, 101 + VALUES, dtype=np.uint64))


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each set that isn't empty."""
    sizes = np.array([len(s) for s in sets], np.int64)
    return mix(np.add.reduceat(mix(np.concatenate(sets)), np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def _sketches(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = np.zeros(len(sets), np.uint64)
            values = np.zeros((len(sets), VALUES), np.int32)
            full = np.flatnonzero(sizes)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                starts = np.cumsum(sizes[full]) - sizes[full]
                keys[full] = _keys([sets[i] for i in full])
                for i, seed in enumerate(_SEEDS):
                    lowest = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)), starts)
                    values[full, i] = (mix(lowest) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(keys.view(np.int64)), lists(list(values), pa.int32())],
                ["id", "n_shingles", "key", "sketch"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            # An id that repeats leads to several texts; each key takes its own.
            own = [i for i, key in enumerate(part.column("key").to_pylist()) if len(sets[i]) and _keys([sets[i]]).view(np.int64)[0] == key]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(own, pa.int64())), lists([sets[i].view(np.int64) for i in own], pa.int64())],
                ["key", "shingles"],
            )

    return run


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked keys one label, the smallest that can be reached.

    Labels pass along links, then each label is replaced by the label's own
    label, so a chain of n links takes about log n turns.
    """
    named = links.join(labels.select(F.col("key").alias("a"), F.col("label").alias("x")), "a").join(
        labels.select(F.col("key").alias("b"), F.col("label").alias("y")), "b"
    )
    ties = saved(named.where("x <> y").select(F.explode(F.expr("array(struct(x, y), struct(y AS x, x AS y))")).alias("t")).select("t.*").distinct())
    if ties.isEmpty():
        return labels
    roots = ties.select(F.col("x").alias("node")).distinct().withColumn("root", F.col("node"))
    while True:
        near = ties.join(roots, ties.y == roots.node).groupBy("x").agg(F.min("root").alias("low"))
        hooked = roots.join(near, roots.node == near.x, "left").select(
            "node", F.least("root", "low").alias("next"), F.col("root").alias("was")
        )
        upper = hooked.select(F.col("node").alias("next"), F.col("next").alias("root"))
        moved = saved(hooked.join(upper, "next").select("node", "root", "was"))
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            break
    return saved(
        labels.join(roots, labels.label == roots.node, "left").select("key", F.coalesce("root", "label").alias("label"))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: first by sketch and size, then by the full sets."""
    side = lambda name: sets.select(F.col("key").alias(name), F.struct("n_shingles", "sketch").alias(f"{name}_head"))
    full = lambda name: sets.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_set"))
    alike = F.expr("aggregate(zip_with(a_head.sketch, b_head.sketch, (x, y) -> int(x = y)), 0, (s, x) -> s + x)")
    few, many = F.least("a_head.n_shingles", "b_head.n_shingles"), F.greatest("a_head.n_shingles", "b_head.n_shingles")
    # Dealt by both keys before the joins, so that the rows of a frequent centre can be split among tasks.
    likely = saved(
        pairs.repartition("a", "b").distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where((few * 100 >= many * percent) & (alike >= LEAST_EQUAL))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        likely.join(full("b"), "b")
        .join(full("a"), "a")
        .where(common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a similarity of ``percent`` / 100 or more.

    Returns one row for each row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (the
    row stands for its group). Words are split at white space with A to Z
    lower-cased; a text with fewer words is one shingle. Null and empty texts
    link with nothing. Rows without an id get their own null as
    ``component_id`` and are kept. Rows that repeat an id are each grouped by
    their own text, and of equal rows one is kept. Other columns are ignored.

    ``percent`` should be 80 or more: the trees are laid out for that. A pair
    at 80 meets in at least one tree with a probability above 0.9999999, and
    from there on no branching loses it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketched = texts.mapInArrow(_sketches(width), f"id {kind}, n_shingles bigint, key bigint, sketch array<int>")
    rows = saved(sketched.withColumn("row", F.monotonically_increasing_id()))
    # Equal sets are one member from here on, whatever the number of copies.
    members = rows.where("n_shingles > 0 AND id IS NOT NULL")
    lowest = saved(members.groupBy("key").agg(F.min(F.struct("id", "row")).alias("first")))
    paths = F.expr(f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, sketch[2 * t], sketch[2 * t + 1]))")
    spread = members.select("key", F.explode(paths).alias("path")).distinct()
    shared = spread.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("path")
    nodes = saved(spread.join(shared, "path"))

    involved = nodes.select("key").distinct()
    source = (
        involved.join(lowest, "key")
        .select(F.col("first.id").alias("id"), "key")
        .join(texts, "id")
        .select("key", "text")
        .mapInArrow(_full_sets(width), "key bigint, shingles array<bigint>")
    )
    heads = members.select("key", "n_shingles", "sketch").join(involved, "key").dropDuplicates(["key"])
    sets = saved(source.join(heads, "key").dropDuplicates(["key"]))
    labels = saved(involved.withColumn("label", F.col("key")))

    for depth in range(DEPTH + 1):
        if nodes.isEmpty():
            break
        centres = _centres(nodes, sets)
        named = nodes.join(labels, "key").join(centres, "path").join(labels.select(F.col("key").alias("a"), F.col("label").alias("of_a")), "a")
        labels = _merge(labels, _confirmed(named.where("label <> of_a").select("a", F.col("key").alias("b")), sets, percent))
        mixed = _mixed(nodes, labels)
        labels = _merge(labels, _confirmed(_all_pairs(mixed), sets, percent))
        largest = MEDIUM_NODE if depth < DEPTH else 2**62
        labels = _merge(labels, _compared(mixed.where(F.col("size").between(SMALL_NODE + 1, largest)), sets, percent))
        large = mixed.where(F.col("size") > largest).select("path", "key").join(centres.where("usual IS NOT NULL"), "path")
        deeper = saved(large.select("key", "path").limit(0) if large.isEmpty() else _branches(large, sets, percent))
        discard(nodes, centres, mixed)
        nodes = deeper
    discard(nodes, sets)

    groups = lowest.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    names = groups.groupBy("label").agg(F.min("first").alias("keeper"))
    named = groups.join(names, "label").select("key", "keeper")
    alone = rows.where("n_shingles = 0 OR id IS NULL").withColumn("keeper", F.struct("id", "row"))
    return (
        members.join(named, "key")
        .select("id", "row", "n_shingles", "keeper")
        .unionByName(alone.select("id", "row", "n_shingles", "keeper"))
        .select(F.col("id").alias(id_col), "n_shingles", F.col("keeper.id").alias("component_id"), (F.col("row") == F.col("keeper.row")).alias("kept"))
    )


def _mixed(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of nodes that hold more than one label, with the node's size."""
    named = nodes.join(labels, "key")
    sizes = named.groupBy("path").agg(
        F.count(F.lit(1)).alias("size"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    return saved(named.join(sizes.where("low <> high").select("path", "size"), "path"))


def _centres(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """One member ``a`` of each node to compare the others with; for large nodes also the ``usual`` shingles.

    Large nodes of different trees hold much the same members. So each member
    counts in its largest node only. There a sample shows which shingles are
    usual, and its member with most usual and fewest other shingles is the
    centre. A poor choice costs time but no links.
    """
    sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("a"))
    small = sizes.where(F.col("size") <= MEDIUM_NODE).select("path", "a", F.lit(None).cast("array<bigint>").alias("usual"))
    large = saved(nodes.join(sizes.where(F.col("size") > MEDIUM_NODE).select("path", "size"), "path"))
    if large.isEmpty():
        return saved(small)
    home = saved(large.groupBy("key").agg(F.max(F.struct("size", "path")).getField("path").alias("home")))
    members = home.groupBy("home").agg(F.count(F.lit(1)).alias("members"), F.min("key").alias("least"))
    chosen = (F.expr("pmod(xxhash64(key, home), members)") < SAMPLE) | (F.col("key") == F.col("least"))
    sample = saved(home.join(members, "home").where(chosen).select("home", "key").join(sets.select("key", "shingles"), "key"))
    counts = sample.groupBy("home").agg(F.count(F.lit(1)).alias("sampled"))
    held = sample.select("home", F.explode("shingles").alias("shingle")).groupBy("home", "shingle").agg(F.count(F.lit(1)).alias("n"))
    usual = held.join(counts, "home").where("2 * n > sampled").groupBy("home").agg(F.collect_list("shingle").alias("usual"))
    value = 2 * F.size(F.array_intersect("shingles", "usual")) - F.size("shingles")
    valued = sample.join(usual, "home", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    central = valued.groupBy("home").agg(F.max(F.struct(value, "key")).getField("key").alias("a"), F.first("usual").alias("usual"))
    homes = large.join(home, "key").groupBy("path").agg(F.mode("home", True).alias("home"))
    found = saved(small.unionByName(homes.join(central, "home").select("path", "a", "usual")))
    discard(large, home, sample)
    return found


def _all_pairs(mixed: DataFrame) -> DataFrame:
    """All pairs of differently labelled members in nodes of at most ``SMALL_NODE``."""
    small = mixed.where(F.col("size") <= SMALL_NODE)
    left = small.select("path", F.col("key").alias("a"), F.col("label").alias("a_label"))
    right = small.select("path", F.col("key").alias("b"), F.col("label").alias("b_label"))
    return left.join(right, "path").where("a < b AND a_label <> b_label").select("a", "b")


def _compared(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar members of each node, found by comparing every pair in tasks.

    A node with many members or shingles is cut into parts, and each two parts
    are a cell of their own. Nodes of several trees that hold the same members
    are compared once.
    """
    weighed = mixed.join(sets.select("key", "n_shingles"), "key")
    nodes = weighed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("held"), F.bit_xor(F.xxhash64("key")).alias("members")
    )
    once = nodes.groupBy("members", "n", "held").agg(F.min("path").alias("path"))
    fits = (F.col("n") <= MEDIUM_NODE) & (F.col("held") <= CELL_SHINGLES)
    halves = F.greatest(F.lit(2), F.ceil(F.col("n") * 2 / MEDIUM_NODE), F.ceil(F.col("held") * 2 / CELL_SHINGLES))
    parts = once.select("path", F.when(fits, 1).otherwise(halves).cast("int").alias("parts"))
    placed = mixed.join(parts, "path").withColumn("part", F.expr("cast(pmod(xxhash64(key, 1), parts) AS int)"))
    spread = placed.select("path", "key", "part", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    # Members of one part meet in every cell of that part, so a cell of its own is needed only for a node's single part.
    cells = spread.join(parts, "path").where("parts = 1 OR part <> other").select(
        "path", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "key"
    )
    held = cells.join(sets.select("key", "shingles"), "key")
    return held.groupBy("path", "low", "high").applyInPandas(_connected(percent), "a bigint, b bigint")


def _connected(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        keys, sets = cell["key"].to_numpy(), cell["shingles"].to_list()
        n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
        _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), sizes)
        # Shingles of one member alone are in no intersection.
        shared = uses > 1
        column = (np.cumsum(shared) - 1)[token]
        order = np.argsort(column[shared[token]], kind="stable")
        owner, column = owner[shared[token]][order], column[shared[token]][order]
        common = np.zeros((n, n), np.float32)
        for first in range(0, int(shared.sum()), COLUMNS):
            start, end = np.searchsorted(column, [first, first + COLUMNS])
            holds = np.zeros((n, COLUMNS), np.float32)
            holds[owner[start:end], column[start:end] - first] = 1
            common += holds @ holds.T
        linked = common.astype(np.int64) * 100 >= (sizes[:, None] + sizes - common.astype(np.int64)) * percent
        lowest = np.arange(n)
        while True:
            reached = np.where(linked, lowest, n).min(axis=1)
            reached = np.minimum(reached, lowest)[np.minimum(reached, lowest)]
            if (reached == lowest).all():
                break
            lowest = reached
        apart = lowest != np.arange(n)
        return pd.DataFrame({"a": keys[lowest[apart]], "b": keys[apart]})

    return run


def _branches(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Send the members of large nodes on, by what sets them apart from their centre.

    A member's traits are the shingles that it has and the centre lacks, and
    those that it lacks and the centre has. Let d(x) be their number, m the
    centre and r = (100 - percent) / (100 + percent). Two members x and y are
    linked if they differ in at most r * (|x| + |y|) shingles; they then have
    at least (d(x) + d(y) - r * (|x| + |y|)) / 2 traits in common. A member x is
    far from the centre, and its links aren't known yet, if d(x) > r * (|x| + |m|).
    So a link of x to any y takes some traits in common, and if k of them are
    needed, one is among the first d - k + 1 of either, in any fixed order.
    Traits that most members share come last in that order: they part nobody.
    """
    t, r = percent / 100, (100 - percent) / (100 + percent)
    own = sets.select("key", F.col("shingles").alias("own"))
    pairs = large.select("a", "key").distinct()
    usual = large.select("a", "usual").dropDuplicates(["a"])
    flip = lambda shingles: F.transform(shingles, lambda s: F.bitwise_not(s))
    centres = saved(
        usual.join(own.withColumnRenamed("key", "a"), "a").select(
            "a", F.col("own").alias("centre"),
            F.concat(flip(F.array_except("own", "usual")), F.array_except("usual", "own")).alias("common"),
        )
    )
    traits = (
        pairs.where("a <> key").join(own, "key").join(centres, "a")
        .select(
            "key", "a", "common", F.size("own").alias("n"), F.size("centre").alias("m"),
            F.concat(F.array_except("own", "centre"), flip(F.array_except("centre", "own"))).alias("traits"),
        )
        .withColumn("ordered", F.concat(F.sort_array(F.array_except("traits", "common")), F.sort_array(F.array_intersect("traits", "common"))))
        .withColumn("d", F.size("ordered"))
    )
    # Linked sets have similar numbers of traits, which calls for more of them in common.
    like = F.ceil(F.col("d") - F.col("n") * ((1 - t) / t) - 1e-9)
    with_far = F.greatest(F.floor((F.col("d") + r * (F.col("m") - F.col("n"))) / 2 - 1e-9) + 1, like, F.lit(1))
    with_any = F.greatest(F.ceil((F.col("d") - r * (F.col("m") + F.col("n"))) / 2 - 1e-9), like, F.lit(1))
    far = F.col("d") > r * (F.col("m") + F.col("n")) + 1e-9
    first = lambda k: F.slice("ordered", 1, F.greatest(F.col("d") - k + 1, F.lit(0)).cast("int"))
    spread = saved(
        traits.select("key", "a", far.alias("far"), F.size(first(with_far)).alias("short"), F.posexplode(F.when(far, first(with_any)).otherwise(first(with_far))).alias("place", "trait"))
        .select("key", F.xxhash64("a", "trait").alias("path"), "far", (F.col("place") < F.col("short")).alias("met"))
    )
    useful = spread.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"), F.max("met").alias("met")).where("n > 1 AND far AND met")
    found = saved(spread.join(useful.select("path"), "path").select("key", "path").distinct())
    discard(spread, centres)
    return found


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=85)
