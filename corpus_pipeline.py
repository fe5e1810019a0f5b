"""Turn a table of documents into packed training sequences, stage by stage.

The table has ``doc_id``, ``text`` and ``source``; further columns of any name are carried along to the last
stage.  Each row is judged by its own text, so rows may share a ``doc_id`` or have none; null and empty texts
are too short and go in the first stage.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import decontamination, line_rules, near_duplicates, packing, personal_data
from marginlens.llm.stored import documents, stored
from marginlens.llm.tokens import tokenizer_path


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``source``, and all columns but the text in one, so that a stage meets no other names."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _unwrapped(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents again, with the new text; ``n_chars`` is renewed where the table has it."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return found.select([new.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents of a source share, and documents that fail the rules."""
    return _unwrapped(line_rules.with_line_rules(_wrapped(docs)).filter("kept"), docs)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def personal_data_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _unwrapped(personal_data.with_personal_data(_wrapped(docs), redact=True), docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into sequences of token ids."""
    return packing.packed(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read by the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
