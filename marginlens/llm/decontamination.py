"""Benchmark passages in documents, found with SimHash windows of the items' sizes.

Windows of a document as long as a benchmark item get a 64-bit SimHash over their five-word shingles, each
weighted by how often it occurs.  An index over eight blocks of eight bits finds every item fingerprint
within the Hamming radius of a window's, and the exact weighted similarity decides.  A window can only be
similar enough if it shares most of an item's shingles, so windows are built around shared shingles only;
this leaves out no similar window.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.stored import documents, small_side, stored
from marginlens.llm.words import let, split_words, window_hashes

WORDS = 5
#: Least weighted Jaccard similarity of a window and an item.
SIMILARITY = 0.8
#: Fingerprints of windows at this similarity differ in about 10 of 64 bits, in more than 23 one time in 100,000.
RADIUS = 23
BLOCKS = 8
_BITS = 64 // BLOCKS


def shingled(text: Column) -> Column:
    """Hashes of the five-word shingles of a text; words are lower-case runs of letters and digits."""
    return let(split_words(F.lower(text), r"[^\p{L}\p{N}]+"), lambda words: window_hashes(words, WORDS))


def benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold passages of benchmark items (``item_id``, ``text``).

    Returns for each document and item with a similar window the best one (the first among equals):
    ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and ``n_words``.  Items with fewer than five words
    match nothing, as do null texts.  Repeated rows give one result; rows without ``doc_id`` give theirs
    with a null.  Other columns are not read.
    """
    items = stored(
        items.select("item_id", shingled(F.col("text")).alias("item")).filter(F.size("item") > 0).distinct()
        .withColumns({"size": F.size("item"), "item_print": simhash(F.col("item"))}),
        "benchmark-items",
    )
    wanted = stored(items.select(F.explode("item").alias("shingle"), "item_id", "size").distinct(), "benchmark-shingles")
    texts = docs.select("doc_id", "text").filter("text is not null").withColumn("text_id", F.xxhash64("text"))
    hits = texts.select("doc_id", "text_id", F.posexplode(shingled(F.col("text"))).alias("at", "shingle"))
    hits = stored(hits.join(small_side(stored(wanted.select("shingle").distinct(), "wanted-shingles")), "shingle"), "shared-shingles")

    # each text once, however many documents have it; an item needs most of its shingles in the text
    shared = hits.select("text_id", "at", "shingle").distinct().join(wanted, "shingle")
    enough = shared.groupBy("text_id", "item_id", "size").agg(F.collect_set("at").alias("places")).filter(F.size("places") >= SIMILARITY * F.col("size"))
    # the first shared shingle of a similar window lies in its first fifth
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - F.floor((1 - SIMILARITY) * F.col("size") + 1e-9).cast("int")), F.col("at"))
    starts = stored(
        enough.select("text_id", "size", F.explode("places").alias("at")).select("text_id", "size", F.explode(starts).alias("start")).distinct(), "window-starts"
    )
    chosen = stored(hits.select("text_id", "doc_id").distinct().join(starts.select("text_id").distinct(), "text_id"), "window-texts")
    owner = chosen.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    bodies = texts.join(small_side(stored(owner, "window-owners")), ["text_id"], "left_semi").select("text_id", "text").dropDuplicates(["text_id"])
    bodies = stored(bodies.select("text_id", shingled(F.col("text")).alias("body")), "window-bodies")
    windows = (
        bodies.join(starts, "text_id").select("text_id", "size", "start", F.slice("body", F.col("start") + 1, F.col("size")).alias("window"))
        .filter(F.size("window") >= SIMILARITY * F.col("size"))
    )
    windows = stored(windows.withColumn("print", simhash(F.col("window"))), "windows")
    near = _within_radius(windows, items)
    similarity = let(
        F.size(F.array_intersect(_numbered(F.col("window")), _numbered(F.col("item")))),
        lambda both: both / (F.size("window") + F.size("item") - both),
    )
    found = (
        near.withColumn("similarity", similarity).filter(F.col("similarity") >= SIMILARITY).groupBy("text_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), (F.size("window") + (WORDS - 1)).alias("n_words"))).alias("best"))
    )
    return chosen.join(found, "text_id").select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"), "best.n_words"
    ).distinct()


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, all columns; each row is judged by its own text."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = small_side(stored(benchmark_passages(texts, items).select(F.col("doc_id").alias("leak")).distinct(), "leaks"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint: each bit is the one that most shingles have there.

    Four bits at a time are counted in the four 16-bit fields of a long, for up to 65,535 shingles; for longer
    arrays two at a time in 32-bit fields.
    """

    def counted(values: Column, width: int) -> Column:
        fields = range(64 // width)
        ones = F.lit(sum(1 << width * j for j in fields))

        def some_bits(shift: Column) -> Column:
            counts = F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + F.call_function("shiftrightunsigned", x, shift).bitwiseAND(ones))
            return let(counts, lambda c: _sum([
                F.when(2 * F.shiftrightunsigned(c, width * j).bitwiseAND(F.lit(2**width - 1)) > F.size(values), F.call_function("shiftleft", F.lit(1).cast("long"), shift + width * j))
                .otherwise(F.lit(0).cast("long")) for j in fields
            ]))

        return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), some_bits), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))

    return let(shingles, lambda x: F.when(F.size(x) <= 65535, counted(x, 16)).otherwise(counted(x, 32)))


def _sum(parts: list[Column]) -> Column:
    total = parts[0]
    for part in parts[1:]:
        total = total.bitwiseOR(part)
    return total


def _within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows with every item of their size whose fingerprint lies within RADIUS.

    Two such fingerprints differ in at most RADIUS // BLOCKS bits in one of the blocks at least, so looking
    up all values that near to an item's block misses none.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(_BITS), n)]
    index = items.select("item_id", "size", "item_print", _blocks(F.col("item_print"))).select(
        "item_id", "size", "item_print", "block", F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: m.bitwiseXOR(F.col("value")))).alias("value")
    )
    probes = windows.select("text_id", "size", "start", "print", _blocks(F.col("print")))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    pairs = probes.join(index, ["size", "block", "value"]).filter(close).select("text_id", "size", "start", "item_id").distinct()
    return pairs.join(windows, ["text_id", "size", "start"]).join(items.select("item_id", "size", "item"), ["item_id", "size"])


def _blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint, a row for each."""
    values = [F.shiftrightunsigned(fingerprint, _BITS * k).bitwiseAND(F.lit(2**_BITS - 1)) for k in range(BLOCKS)]
    return F.posexplode(F.array(*values)).alias("block", "value")


def _numbered(shingles: Column) -> Column:
    """Shingles made distinct by counting repeated ones, so that set operations respect their weights."""
    return let(F.sort_array(shingles), lambda x: F.transform(x, lambda h, k: F.xxhash64(h, k - F.array_position(x, h))))
