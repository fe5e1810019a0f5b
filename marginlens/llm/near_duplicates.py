"""Exact n-gram Jaccard join with adaptive multi-match prefixes.

Shingles are ordered globally: rare ones first, then by hash.  Two documents that are similar enough
share at least L shingles within the first ``n - ceil(t * n) + L`` of each, for any L.  A document whose
prefix holds shingles with many estimated candidates gets a longer prefix (a larger L), and a pair then
has to share correspondingly more prefix shingles before its whole sets are compared.

Equal sets are treated as one class throughout.  Shingles known to be frequent link their documents in
a star instead of in pairs; families found in this way are compared in blocks, with whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.components import connected_components
from marginlens.llm.shingles import batches_of_texts, mix, shingle_sets
from marginlens.llm.stored import documents, small_side, stored

#: Longest list of frequent shingles; their least frequency is doubled until the list is no longer than this.
FREQUENT_MAX = 2_000_000
#: Shingles counted together in a task.
COUNTED = 4_000_000
#: Longest list of documents of one shingle that is turned into pairs; longer lists make stars.
PAIRED = 256
#: Documents of a family that are compared at once.
BLOCK = 512


def shingle_joined(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    ``doc_id`` reachable by links, itself included) and ``n_links`` (other documents it is linked with).
    A text with fewer words is one shingle; a null text or one without words has none and is never linked.
    Rows without ``doc_id`` are never linked either and get a null component.  Only ``doc_id`` and ``text``
    are read, so other columns may have any name.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = stored(docs.mapInArrow(lambda b: _describe(b, words), "doc_id long, n long, key long, common long, hits long"), "shingle-sets")
    sets = seen.filter("common is null").select("doc_id", "n", "key")
    classes = stored(
        sets.filter("n > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "shingle-classes",
    )
    counted = stored(seen.filter("common is not null").groupBy("common").agg(F.sum("hits").alias("hits")), "repeated-shingles")
    least = 8
    while counted.filter(F.col("hits") >= least).count() > FREQUENT_MAX:
        least *= 2
    frequent = counted.filter(F.col("hits") >= least).toPandas()
    common, hits = frequent["common"].to_numpy("i8").view("u8"), frequent["hits"].to_numpy("i8")
    order = np.argsort(common)
    table = docs.sparkSession.sparkContext.broadcast((common[order], hits[order]))
    posted = stored(
        docs.filter("doc_id is not null").mapInArrow(lambda b: _prefixes(b, words, percent, table), "shingle long, key long, n int, p int, frequent boolean"),
        "prefixes",
    )
    families = connected_components(stored(_candidates(posted, percent), "candidates"))
    linked = _linked(docs, stored(families.join(classes, families["node"] == classes["key"]).drop("node"), "families"), words, percent)
    joined = connected_components(linked.filter("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    joined = stored(joined.join(classes.withColumnRenamed("key", "node"), "node"), "joined")
    groups = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    known = (
        classes.join(joined.join(groups, "component").select(F.col("node").alias("key"), "component_id"), "key", "left")
        .join(links, "key", "left")
        .select("key", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = F.col("n") == 0
    return sets.join(known, "key", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))).alias("component_id"),
        F.when(alone | F.col("doc_id").isNull(), F.lit(0)).otherwise(F.col("n_links")).alias("n_links"),
    )


def documents_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 percent."""
    return shingle_joined(documents(spark, folder), words=4, percent=85)


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, all columns: the one with the smallest ``doc_id``.

    Each row is judged by its own text, also where rows share a ``doc_id`` or have none; a row without one stays
    only if its whole group has none.  Of equal rows one stays.  Rows without words are all kept.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-rows")
    found = shingle_joined(rows.select(F.col("row").alias("doc_id"), "document.text"), words, percent).select(F.col("doc_id").alias("row"), "component_id")
    found = stored(found.join(rows.select("row", F.col("document.doc_id").alias("id")), "row"), "row-groups")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row"))["row"].alias("stays")
    groups = stored(found.groupBy("component_id").agg(first, F.count("*").alias("n")).filter("n > 1").drop("n"), "groups-of-rows")
    dropped = stored(found.join(small_side(groups), "component_id").filter("row <> stays").select("row"), "near-duplicates")
    return rows.join(small_side(dropped), "row", "left_anti").select("document.*")


def _key(shingles: np.ndarray) -> int:
    """64-bit identity of a set of shingles."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view("i8")[0]) if len(shingles) else 0


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each document with the size and identity of its set, and counts of repeated shingles."""
    held, size = [], 0

    def frequent() -> pa.RecordBatch:
        found, hits = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, "u8"), np.zeros(0, "i8"))
        return _rows(common=found[hits > 2].view("i8"), hits=hits[hits > 2])

    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, part in batches_of_texts(texts):
            own = []
            for one in shingle_sets(part, words):
                own.append((len(one), _key(one)))
                held.append(one)
                size += len(one)
            n, keys = np.array(own, "i8").reshape(-1, 2).T
            yield _rows(doc_id=ids.slice(start, len(part)), n=n, key=keys)
            if size >= COUNTED:
                yield frequent()
                held, size = [], 0
    yield frequent()


def _rows(**columns) -> pa.RecordBatch:
    """Rows of the table of sets; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    names = ("doc_id", "n", "key", "common", "hits")
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(n, pa.int64()) for c in names], names=names
    )


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, table) -> Iterator[pa.RecordBatch]:
    """The prefix of each document: its first shingles in the global order, as many as its candidates call for."""
    common, hits = table.value
    for batch in batches:
        for _, part in batches_of_texts(batch.column(1)):
            out: list[tuple] = []
            for one in shingle_sets(part, words):
                n = len(one)
                if not n:
                    continue
                at = np.minimum(np.searchsorted(common, one), max(len(common) - 1, 0))
                known = common[at] == one if len(common) else np.zeros(n, bool)
                order = np.argsort(known, kind="stable")
                expected = np.where(known, hits[at], 1)[order] if len(common) else np.ones(n)
                p = n - -(-percent * n // 100) + 1
                more = int(np.log2(expected[:p].mean()))
                p = min(n, p + more)
                out.append((one[order[:p]], np.full(p, _key(one)), np.full(p, n, "i4"), np.full(p, p, "i4"), known[order[:p]]))
            if out:
                shingle, key, n, p, known = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view("i8")), pa.array(key), pa.array(n), pa.array(p), pa.array(known)],
                    names=["shingle", "key", "n", "p", "frequent"],
                )


def _candidates(posted: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between classes that may be similar; every similar pair is connected by them."""
    often = posted.filter("frequent").select("shingle", "key").distinct()
    centres = often.groupBy("shingle").agg(F.min("key").alias("centre"))
    stars = often.join(centres, "shingle").filter("key <> centre").select(F.col("key").alias("a"), F.col("centre").alias("b")).distinct()
    rare = posted.filter("not frequent").select("shingle", "key", "n", "p").repartition("shingle").sortWithinPartitions("shingle", "key")
    pairs = (
        rare.mapInArrow(lambda b: _pairs(b, percent), "a long, b long, shared long, needed long")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))
        .filter("shared >= needed").select("a", "b")
    )
    return stars.unionByName(pairs)


def _pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that share a rare shingle, with the number shared here and the number they need.

    Rows come ordered by shingle.  A list longer than PAIRED gives a star around its first class, so
    neither memory nor output grows with its square.
    """
    kept = np.zeros((4, 0), "i8")
    star = None
    for batch in batches:
        rows = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False).astype("i8") for c in batch.columns])], axis=1)
        if star is not None:
            same = rows[0] == star[0]
            yield _edges(rows[1][same], np.full(same.sum(), star[1]))
            rows = rows[:, ~same]
            star = star if not rows.shape[1] else None
        if not rows.shape[1]:
            kept = rows
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        kept, rows = rows[:, last:], rows[:, :last]
        if kept.shape[1] > 50 * PAIRED:
            star = kept[0][0], kept[1][0]
            yield _edges(kept[1], np.full(kept.shape[1], star[1]))
            kept = kept[:, :0]
        yield from _listed(rows, percent)
    yield from _listed(kept, percent)


def _listed(rows: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of complete lists."""
    if not rows.shape[1]:
        return
    fresh = np.ones(rows.shape[1], bool)
    fresh[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
    rows = rows[:, fresh]
    _, first, length = np.unique(rows[0], return_index=True, return_counts=True)
    long = np.repeat(length > PAIRED, length)
    yield _edges(rows[1][long], np.repeat(rows[1][first], length)[long])
    rows = rows[:, ~long]
    found = []
    for step in range(1, PAIRED):
        a = np.flatnonzero(rows[0][step:] == rows[0][:-step])
        if not len(a):
            break
        x, y = rows[:, a], rows[:, a + step]
        near = 100 * np.minimum(x[2], y[2]) >= percent * np.maximum(x[2], y[2])
        x, y = x[:, near], y[:, near]
        overlap = -(-percent * (x[2] + y[2]) // (100 + percent))
        found.append(np.stack([x[1], y[1], overlap - np.maximum(x[2] - x[3], y[2] - y[3])]))
    if found:
        a, b, needed = np.concatenate(found, axis=1)
        order = np.lexsort((b, a))
        a, b, needed = a[order], b[order], needed[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        yield _edges(a[at], b[at], np.diff(np.append(at, len(a))), needed[at])


def _edges(a: np.ndarray, b: np.ndarray, shared: np.ndarray | None = None, needed: np.ndarray | None = None) -> pa.RecordBatch:
    a, b = np.asarray(a, "i8"), np.asarray(b, "i8")
    shared = np.ones(len(a), "i8") if shared is None else shared
    needed = np.full(len(a), -(2**40)) if needed is None else needed
    # a pair that a long list has in its star needs no count, whatever other lists say
    shared = np.where(needed < 0, 2**40, shared)
    return pa.RecordBatch.from_arrays([pa.array(x.astype("i8")) for x in (a, b, shared, needed)], names=["a", "b", "shared", "needed"])


def _linked(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole sets of each family: ``key``, ``root`` (a class it is connected with) and ``links``."""
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    rooms = F.ceil(F.col("members") / BLOCK).cast("int")
    few = families.count() // BLOCK + 1
    placed = families.join(sizes, "component").select(
        F.col("first_id").alias("doc_id"), "key", "copies",
        F.when(rooms > 1, F.col("component")).alias("family"),
        F.when(rooms > 1, rooms).otherwise(1).alias("rooms"),
        F.when(rooms > 1, F.pmod(F.xxhash64("key"), rooms)).otherwise(F.pmod(F.xxhash64("component"), F.lit(few))).cast("int").alias("room"),
    )
    placed = stored(placed, "blocks")
    sets = docs.join(small_side(placed), "doc_id").select("text", "key", "copies", "family", "rooms", "room").mapInArrow(
        lambda b: _whole_sets(b, words), "key long, copies long, family long, room int, rooms int, shingles binary"
    )
    other = F.explode(F.when(F.col("family").isNull(), F.array("room")).otherwise(F.sequence(F.lit(0), F.col("rooms") - 1)))
    spread = sets.withColumn("other", other).select(
        "key", "copies", "shingles", "room", "family", F.least("room", "other").alias("i"), F.greatest("room", "other").alias("j")
    )
    return stored(spread.groupBy("family", "i", "j").applyInPandas(lambda g: compare_block(g, percent), "key long, root long, links long"), "links")


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in batches_of_texts(batch.column("text")):
            sets = list(shingle_sets(part, words))
            rows = batch.slice(start, len(part))
            right = pa.array([_key(x) for x in sets]) if sets else pa.array([], pa.int64())
            out = pa.RecordBatch.from_arrays(
                [rows.column(c) for c in ("key", "copies", "family", "room", "rooms")] + [pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["key", "copies", "family", "room", "rooms", "shingles"],
            )
            yield out.filter(pc.equal(right, rows.column("key")))  # an id may stand on rows with other texts


def compare_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """All links between the two sides of a block, or within it where both sides are the same.

    Returns for each class the smallest class it is connected with here, and how many documents it links to.
    """
    group = group.drop_duplicates("key").sort_values("key").reset_index(drop=True)
    sets = [np.frombuffer(x, "u8") for x in group["shingles"]]
    keys, copies, side = group["key"].to_numpy(), group["copies"].to_numpy(), group["room"].to_numpy()
    inner = group["i"].iat[0] == group["j"].iat[0]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    root, links = np.arange(len(sets)), np.zeros(len(sets), "i8")
    for k, own in enumerate(sets):
        low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
        count = high - low
        at = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        both = np.bincount(owner[at], minlength=len(sets))
        near = 100 * both >= percent * (sizes + sizes[k] - both)
        near[k] = False
        if not inner:
            near &= side != side[k]
        links[k] = copies[near].sum()
        if near.any():
            joined = np.unique(np.append(root[near], root[k]))
            root[np.isin(root, joined)] = joined[0]
    return pd.DataFrame({"key": keys, "root": keys[root], "links": links})
