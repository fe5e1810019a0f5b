"""Company-facts JSON documents, parsed inside the JVM with declared schemas.

A document is valid when its body is exactly one JSON object.  The reader stops after the first
complete value, so the body is read as the first element of an array whose second element is a
marker: text behind the object, a second object or a missing end all move the marker.

The wanted facts are read with a schema of the nine wanted tags of one taxonomy and one unit, every
leaf as text, so that a missing value can be told from a malformed one; all other tags are skipped
while parsing.  Parsed values leave each step through a generator (``inline_outer``), which keeps
later filters from being pushed below it with copies of the parsing expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.constants import TAG_PRIORITY, TAXONOMY, UNIT
from marginlens.functions.text import cik_from_file_name, parse_iso_date
from marginlens.schemas import FACT_FIELDS

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number as the value of a fact field; a quotation mark inside a text is escaped, so it never matches there.
_NUMBER = r"(\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"


def facts_schema(tags=TAG_PRIORITY, taxonomy: str = TAXONOMY, unit: str = UNIT, fields=FACT_FIELDS) -> T.StructType:
    """Schema reading ``facts[taxonomy][tag].units[unit]`` for the wanted tags only."""
    fact_list = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in fields]))
    tag_type = T.StructType(
        [T.StructField("units", T.StructType([T.StructField(unit, fact_list)]))]
    )
    tag_fields = [T.StructField(tag, tag_type) for _, tag, _ in tags]
    return T.StructType(
        [T.StructField("facts", T.StructType([T.StructField(taxonomy, T.StructType(tag_fields))]))]
    )


def _with_marker(body: Column, fields: list[str]) -> Column:
    """The body and the marker as an array of structs with these top-level fields as text."""
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*fields, "_end"]]))
    return F.from_json(F.concat(F.lit("["), body, F.lit(',{"_end":"1"}]')), schema, _STRICT)


def _is_one_object(body: Column, items: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*\{") & (F.get(items, F.lit(1))["_end"] == "1"), F.lit(False))


def facts_json_scan(docs: DataFrame) -> DataFrame:
    """Per document: its company, whether it parses, the entity name and taxonomy count.

    The taxonomy count is NULL unless ``facts`` is an object; its values may have any type.
    """
    body = F.col("body")

    def outline(items: Column) -> Column:
        valid = _is_one_object(body, items)
        first = F.when(valid, F.get(items, F.lit(0)))
        return F.struct(
            valid.alias("is_valid"),
            first["entityName"].alias("entity_name"),
            F.array_size(F.json_object_keys(first["facts"])).cast("int").alias("n_taxonomies"),
        )

    parsed = F.transform(F.array(_with_marker(body, ["entityName", "facts"])), outline)
    return docs.select(
        "doc_id", cik_from_file_name(F.col("file_name")).alias("cik"), "fetched_at", F.inline_outer(parsed)
    )


def latest_document_keys(docs: DataFrame) -> DataFrame:
    """Per cik, the doc_id of its latest document (greatest fetched_at, then doc_id).

    Reads only the narrow columns; the partial aggregation also collapses a
    company with very many fetches before the exchange.
    """
    return (
        docs.select(cik_from_file_name(F.col("file_name")).alias("cik"), "doc_id", "fetched_at")
        .filter(F.col("cik").isNotNull())
        .groupBy("cik")
        .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    )


def wanted_fact_lists(docs: DataFrame, tags=TAG_PRIORITY, fields=FACT_FIELDS) -> DataFrame:
    """Per document: cik, doc_id, fetched_at, is_valid and one entry per wanted tag, with these fact fields.

    ``tag_facts`` is an array of (metric, tag, tag_rank, facts) where facts is
    the tag's fact list for the unit, NULL when absent.  Numbers of facts are
    quoted before parsing, so that they are kept as written.
    """
    body = F.col("body")
    quoted = F.regexp_replace(body, f'"({"|".join(fields)})"{_NUMBER}', '"$1"$2"$3"')
    facts = F.from_json(quoted, facts_schema(tags, fields=fields), _STRICT)
    parsed = F.transform(
        F.array(_is_one_object(body, _with_marker(body, []))),
        lambda valid: F.struct(valid.alias("is_valid"), F.when(valid, facts).alias("_p")),
    )
    entries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(tag).alias("tag"),
            F.lit(rank).alias("tag_rank"),
            F.col("_p.facts")[TAXONOMY][tag]["units"][UNIT].alias("facts"),
        )
        for metric, tag, rank in tags
    ]
    return docs.select(
        cik_from_file_name(F.col("file_name")).alias("cik"), "doc_id", "fetched_at", F.inline_outer(parsed)
    ).select("cik", "doc_id", "fetched_at", "is_valid", F.array(*entries).alias("tag_facts"))


def explode_facts(fact_lists: DataFrame) -> DataFrame:
    """One row per fact of valid documents, with its position in the tag's list."""
    fields = fact_lists.schema["tag_facts"].dataType.elementType["facts"].dataType.elementType.names
    per_tag = fact_lists.filter("is_valid").select(
        "cik", "doc_id", F.inline("tag_facts")
    )
    facts = per_tag.select(
        "cik",
        "doc_id",
        "metric",
        "tag",
        F.col("tag_rank").cast("int").alias("tag_rank"),
        F.posexplode("facts").alias("fact_pos", "f"),
    )
    start = parse_iso_date(F.col("f.start"))
    end = parse_iso_date(F.col("f.end"))
    return facts.select(
        "cik",
        "doc_id",
        "metric",
        "tag",
        "tag_rank",
        F.col("fact_pos").cast("int").alias("fact_pos"),
        *[F.col(f"f.{name}").alias(name) for name in fields],
        F.datediff(end, start).cast("int").alias("duration_days"),
    )
