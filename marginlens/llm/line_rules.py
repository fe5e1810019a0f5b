"""Quality rules from line frequencies across documents.

Lines that many different documents of one host share (menus, notices, footers) are removed, and documents
of which too little remains are rejected, together with those that are short or repeat themselves.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.stored import documents, small_side, stored
from marginlens.llm.words import let, split_words, window_hashes

SPACE = r"[\x20\x09-\x0D]+"
#: A document needs this many words, before and after the removal of frequent lines.
LEAST_WORDS = 20
#: Share of words in repeated eight-word windows, in percent, above which a document is rejected.
MOST_REPEATED = 30
#: A line is frequent when it stands in this many different documents of its host, however many the host has.
LINE_DOCUMENTS = 10
#: Five-word runs by which a text is compared with the others of its host: those with the smallest hashes.
SKETCH = 64
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ADDED = (*_MEASURES, "base_failed", "kept", "frequent_lines", "line_host", "text_id", "measures", "remaining")


def frequent_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """The frequent lines of each text that has any: ``line_host``, ``text_id`` and ``frequent_lines``.

    Lines are given by the hash of the trimmed lower-case line, texts by their hash.  Documents with equal texts
    count once, and so do near copies, whose common lines are their content and not a host's furniture.  They are
    told apart by what stands outside the lines that enough texts share, so a page counts however much of it is
    menu: at least half of the five-word runs there must be new, that is, stand neither in such a line nor outside
    them in a text of the host that comes before, in the order of the hashes.  In a near copy only changed lines
    are left, most of whose runs stand in the line as it was.  The share is exact for up to SKETCH runs and estimated
    from as many for longer texts; fewer than five words outside tell nothing, and such a text does not count.
    A null host is a host of its own, the empty name.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    texts = docs.select(_host(host).alias("line_host"), F.xxhash64(text).alias("text_id"), text.alias("text"))
    every = texts.select("line_host", "text_id", F.explode(F.array_distinct(F.transform(lines, line_hash))).alias("line"))
    every = stored(every.distinct(), "text-lines")
    shared = small_side(stored(_often(every), "shared-lines"))
    held = stored(every.join(shared, ["line_host", "line"]), "texts-of-lines")

    def runs(text: Column) -> Column:
        return let(split_words(text, SPACE), lambda words: F.array_distinct(window_hashes(words, 5)))

    def holding(rows: DataFrame, name: str) -> DataFrame:
        """Texts with the lines that these rows give for them."""
        lists = rows.groupBy("line_host", "text_id").agg(F.collect_list("line").alias("lines"))
        return texts.join(small_side(stored(lists, name)), ["line_host", "text_id"])

    outside = F.slice(F.sort_array(runs(_without(F.col("text"), F.col("lines")))), 1, SKETCH)
    found = stored(holding(held, "line-holders").select("line_host", "text_id", outside.alias("runs")), "text-runs")
    found = found.select("line_host", F.struct("text_id", F.size("runs").alias("n")).alias("first"), F.explode("runs").alias("run"))
    shown = held.groupBy("line_host", "line").agg(F.min("text_id").alias("text_id"))  # one text for each line
    inside = holding(shown, "lines-shown").select("line_host", F.explode(F.filter(F.split("text", "\n"), lambda x: F.array_contains("lines", line_hash(x)))).alias("line"))
    inside = stored(inside.distinct().select("line_host", F.explode(runs(F.col("line"))).alias("run")).distinct(), "line-runs")
    firsts = found.groupBy("line_host", "run").agg(F.min("first").alias("first")).join(small_side(inside), ["line_host", "run"], "left_anti")
    own = firsts.groupBy("line_host", "first").count().filter(2 * F.col("count") >= F.col("first.n")).select("line_host", "first.text_id")
    frequent = small_side(stored(_often(held.join(small_side(stored(own, "own-texts")), ["line_host", "text_id"], "left_semi")), "frequent-lines"))
    return held.join(frequent, ["line_host", "line"]).groupBy("line_host", "text_id").agg(F.collect_list("line").alias("frequent_lines"))


def with_line_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every document and remove frequent lines from its ``text``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    short or too repetitive) and ``kept`` (also enough words left without frequent lines); input columns with
    these names, or the working names frequent_lines, line_host, text_id, measures and remaining, are replaced.  The
    measures refer to the whole text, before the removal.  A null text stays null and has no words.
    """
    docs = docs.drop(*_ADDED)
    lines = small_side(stored(frequent_lines(docs, host), "lines-of-texts"))
    text = F.coalesce("text", F.lit(""))
    joined = docs.withColumns({"line_host": _host(host), "text_id": F.xxhash64(text)}).join(lines, ["line_host", "text_id"], "left")
    rest = _without(text, F.col("frequent_lines"))
    judged = joined.withColumns({"measures": _measures(text), "remaining": F.when(F.col("frequent_lines").isNotNull(), rest)})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.when(F.col("remaining").isNull(), F.col("n_words")).otherwise(F.size(split_words(F.col("remaining"), SPACE)))
    columns = [F.coalesce("remaining", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return (
        judged.select("*", *[F.col("measures")[c].cast("long").alias(c) for c in _MEASURES])
        .withColumn("base_failed", failed)
        .select(*columns, *_MEASURES, "base_failed", (~F.col("base_failed") & (left >= LEAST_WORDS)).alias("kept"))
    )


def documents_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of the line rules for all documents."""
    return with_line_rules(documents(spark, folder).select("doc_id", "text", "source")).drop("text", "source")


def _often(held: DataFrame) -> DataFrame:
    """Lines that enough texts of their host hold, from distinct rows of host, text and line."""
    return held.groupBy("line_host", "line").count().filter(F.col("count") >= LINE_DOCUMENTS).select("line_host", "line")


def _host(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _without(text: Column, lines: Column) -> Column:
    """The text without the lines that have these hashes."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(lines, line_hash(x))), "\n")


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        split_words(text, SPACE),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            _repeated(words, 8).alias("n_repeat_words"),
        ),
    )


def _repeated(words: Column, size: int) -> Column:
    """Number of words in windows of ``size`` words that the text holds twice or more."""

    def equal_windows(places: Column) -> Column:
        """Starts of repeated windows, ascending, from (hash, start) in order."""

        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(places, k)["hash"] == x["hash"], F.lit(False))

        repeated = F.filter(places, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        """Words under windows with these starts; overlaps count once."""
        fresh = F.transform(starts, lambda x, k: F.least(F.lit(size), F.coalesce(x - F.get(starts, k - 1), F.lit(size))))
        return F.aggregate(fresh, F.lit(0), lambda total, x: total + x)

    def of_hashes(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(places, equal_windows), covered)).otherwise(0)

    return let(window_hashes(words, size), of_hashes)
