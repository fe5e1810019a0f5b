"""Merkle fixity audit of replicated WARC files.

Each record is hashed where it is read; ordered byte ranges of a file are hashed into the nodes of a tree.
Replicas are compared by their roots first, and only the branches that differ are followed down to the
records that differ, so comparing two sound replicas costs one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.stored import stored

#: Bytes of a file under one lowest node, and nodes under each higher one.
RANGE_BYTES = 1 << 18
FAN_OUT = 16
#: Captures written to one WARC file by page_records.
RECORDS = 500


def warc_record(url: Column, body: Column) -> Column:
    """The bytes of a WARC/1.1 resource record; null values count as empty."""
    body, url = F.coalesce(body, F.lit("")), F.coalesce(url, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


def page_records(pages: DataFrame) -> DataFrame:
    """Digests of captured pages (``page_id``, ``url``, ``html``) as they lie in WARC files of RECORDS captures.

    Returns ``warc_file``, ``offset``, ``length``, ``record_id`` (the page_id) and ``digest``.  Pages are laid out
    in order of ``page_id``; rows without one go to a file of their own, and repeated ids lie side by side.
    Only digests and lengths are moved to place the records, not the pages.
    """
    record = warc_record(F.col("url"), F.col("html"))
    rows = pages.select(
        F.coalesce(F.format_string("capture-%08d.warc", F.floor(F.col("page_id") / RECORDS)), F.lit("capture-unnumbered.warc")).alias("warc_file"),
        F.col("page_id").alias("record_id"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"),
    )
    before = Window.partitionBy("warc_file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def merkle_tree(records: DataFrame, levels: int) -> DataFrame:
    """Nodes of the trees of all files: ``warc_file``, ``level``, ``node`` (its position) and ``hash``.

    A node of level 0 covers the records that start in RANGE_BYTES bytes; higher ones cover FAN_OUT nodes.
    """
    nodes = records.select("warc_file", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.struct("offset", "length", "digest").alias("part"))
    tree = None
    for level in range(levels):
        own = F.transform(F.sort_array(F.collect_list("part")), lambda x: F.concat_ws(":", *[x[k].cast("string") for k in ("offset", "length", "digest")]))
        hashed = stored(nodes.groupBy("warc_file", "node").agg(F.sha2(F.concat_ws("\n", own), 256).alias("hash")), "merkle-nodes")
        found = hashed.withColumn("level", F.lit(level))
        tree = found if tree is None else tree.unionByName(found)
        part = F.struct(F.col("node").alias("offset"), F.lit(0).cast("long").alias("length"), F.col("hash").alias("digest"))
        nodes = hashed.select("warc_file", F.floor(F.col("node") / FAN_OUT).alias("node"), part.alias("part"))
    return tree


def differing_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Audit two replicas given by their record digests (as from page_records).

    Returns a row for each record that differs: ``warc_file``, ``offset``, ``record_id``, ``status`` (``changed``,
    ``missing`` in the second replica, ``extra`` there, or ``moved``: sound, but at another offset, as behind a
    lost or lengthened record), ``our_digest``, ``their_digest`` and ``their_offset``.  ``offset`` is ours, or theirs
    for an extra record.  Changed records are known by their ``record_id``, those without one by their offset.
    Empty replicas are allowed.  Extra columns are ignored.
    """
    columns = ["warc_file", "offset", "length", "record_id", "digest"]
    ours, theirs = (stored(x.select(columns), "record-digests") for x in (ours, theirs))
    last = ours.select("offset").unionByName(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while last // RANGE_BYTES >= FAN_OUT ** (levels - 1):
        levels += 1
    trees = [merkle_tree(x, levels) for x in (ours, theirs)]

    branches = None
    for level in range(levels - 1, -1, -1):
        a, b = (x.filter(F.col("level") == level).select("warc_file", "node", "hash") for x in trees)
        if branches is not None:
            below = branches.select("warc_file", F.explode(F.sequence(F.col("node") * FAN_OUT, F.col("node") * FAN_OUT + FAN_OUT - 1)).alias("node"))
            a, b = (x.join(below, ["warc_file", "node"], "left_semi") for x in (a, b))
        both = a.join(b.withColumnRenamed("hash", "other"), ["warc_file", "node"], "full")
        branches = stored(both.filter(~F.col("hash").eqNullSafe(F.col("other"))).select("warc_file", "node"), "differing-nodes")

    ours, theirs = (
        x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(branches, ["warc_file", "node"], "left_semi").drop("node")
        for x in (ours, theirs)
    )
    both = _paired(ours, theirs, ["offset", "length", "digest"]).filter("our is null or their is null")
    both = stored(_paired(*_sides(both), ["record_id", "digest"]), "moved-records")
    moved = both.filter("our is not null and their is not null").withColumn("status", F.lit("moved"))
    rest = _sides(both.filter("our is null or their is null"))
    rest = _paired(*(x.withColumn("place", F.when(F.col("record_id").isNull(), F.col("offset"))) for x in rest), ["record_id", "place"])
    status = F.when(F.col("their").isNull(), "missing").when(F.col("our").isNull(), "extra").otherwise("changed")
    return moved.unionByName(rest.withColumn("status", status)).select(
        "warc_file", F.coalesce("our.offset", "their.offset").alias("offset"), F.coalesce("our.record_id", "their.record_id").alias("record_id"),
        "status", F.col("our.digest").alias("our_digest"), F.col("their.digest").alias("their_digest"), F.col("their.offset").alias("their_offset"),
    )


def _paired(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Records of two replicas side by side (``warc_file``, ``our``, ``their``) where file and keys are equal.

    Nulls are equal.  Among records with equal keys the first goes with the first, and so on; one without
    a partner stands alone.
    """
    def numbered(records: DataFrame, name: str) -> DataFrame:
        key = F.struct("warc_file", *keys)
        turn = F.row_number().over(Window.partitionBy("warc_file", *keys).orderBy("offset", "digest"))
        return records.select(F.struct(key.alias("key"), turn.alias("turn")).alias("pair"), F.struct("offset", "length", "record_id", "digest").alias(name))

    a, b = numbered(ours, "our"), numbered(theirs, "their").withColumnRenamed("pair", "other")
    both = a.join(b, a["pair"].eqNullSafe(b["other"]), "full")
    return both.select(F.coalesce("pair", "other")["key"]["warc_file"].alias("warc_file"), "our", "their")


def _sides(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of each replica that stand alone or in pairs."""
    return tuple(both.filter(F.col(x).isNotNull()).select("warc_file", f"{x}.*") for x in ("our", "their"))
