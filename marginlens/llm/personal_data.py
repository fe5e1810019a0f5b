"""Personal data found from anchors: one Aho-Corasick pass, then local parsers around each hit.

The automaton looks for at-signs, plus signs, digits, URL schemes and words that announce an account or a
secret.  Around each hit a parser expands to the boundaries of the item and validates it.  Text without
anchors costs only the one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.stored import documents, slices

#: Kinds in the order in which spans with the same start are listed; the first four have fixed patterns.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile("[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_USER = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9-]")
_IBAN = re.compile(r"[^A-Za-z0-9]{1,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\x20(?:number|no\.?|nr\.?|id))?[\x20:#=]{1,3}([0-9](?:[\x20-]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
_SECRET = re.compile(r"""\x20?[=:]\x20?["']?([^\s"'<>]{8,})""")
_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")

#: Words that announce an account number or a secret; each is looked for in lower, title and upper case.
_ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta")
_SECRET_CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey")


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        found.add_word(anchor, (anchor if anchor in "@+" else "digit", 1))
    found.add_word("://", ("scheme", 3))
    found.add_word("AKIA", ("key", 4))
    for kind, cues in (("iban", ("iban",)), ("account", _ACCOUNT_CUES), ("secret", _SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.title(), cue.upper()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Check sum of payment card numbers."""
    return sum(int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(digits))) % 10 == 0


def iban(text: str) -> bool:
    """Check sum of international bank account numbers."""
    plain = text.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _iban_end(text: str, start: int, longest: int) -> int | None:
    """End of the account number that starts here: the last end of a word or group where its check sum holds.

    Words in capitals may follow the number, and look like more groups of it.
    """
    for end in range(longest, start + 14, -1):
        if not text[end : end + 1].isalnum() and text[end - 1] != " " and len(text[start:end].replace(" ", "")) >= 15 and iban(text[start:end]):
            return end
    return None


def _digits(text: str) -> str:
    return "".join(x for x in text if x in "0123456789")


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item in a text, in code points, by start and then kind.

    Items of one kind never overlap: the leftmost is taken and the search goes on behind it, also where the
    item fails its validation; only behind a wrong IBAN it goes on at once, as another may follow directly.
    """
    found: list[tuple[str, int, int]] = []
    done, no_ip = dict.fromkeys(KINDS, 0), 0

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        if start >= done[kind]:
            done[kind] = end
            if valid:
                found.append((kind, start, end))

    for last, (anchor, size) in _automaton().iter(text or ""):
        at, after = last - size + 1, last + 1
        if anchor == "digit":
            if at >= max(done["ip"], no_ip):
                if m := _IP.match(text, at):
                    take("ip", *m.span(), all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")))
                else:  # what follows these digits is no address, so none begins at a later one of them either
                    no_ip = _DIGITS.match(text, at).end()
            if at >= done["card"] and (m := _CARD.match(text, at)):
                number = _digits(m[0])
                take("card", *m.span(), 12 <= len(number) <= 19 and luhn(number))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", *m.span(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "scheme":
            if m := _USER.match(text, at):
                take("login", *m.span(1))
        elif anchor == "key":
            if (at == 0 or not text[at - 1].isalnum()) and (m := _KEY.match(text, at)):
                take("secret", *m.span())
        elif anchor == "iban":
            if (m := _IBAN.match(text, after)) and (end := _iban_end(text, *m.span(1))):
                take("account", m.start(1), end)
        elif anchor == "account":
            if m := _ACCOUNT.match(text, after):
                take("account", *m.span(1))
        elif after + 4 >= done["secret"] and (m := _SECRET.match(text, after)):  # it begins within 4 characters
            take("secret", *m.span(1), any(x.isdigit() for x in m[1]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each item replaced by its kind in brackets; overlapping items give one replacement."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def with_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Add ``personal_data``, the items found in ``text``: an array of structs (kind, start, end).

    With ``redact``, ``text`` has them replaced; the offsets still refer to the text as it was.  All other
    columns and all rows are kept, repeated ones too; an input column named ``personal_data`` is replaced.
    A null text stays null and has no items.
    """
    docs = docs.drop("personal_data")
    schema = T.StructType([*docs.schema.fields, T.StructField("personal_data", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, 1000):
            at = batch.schema.get_field_index("text")
            columns, texts = list(batch.columns), batch.column(at).to_pylist()
            spans = [personal_spans(x) for x in texts]
            if redact:
                columns[at] = pa.array([redacted(x, y) if y else x for x, y in zip(texts, spans, strict=True)], columns[at].type)
            items = pa.array([[dict(zip(("kind", "start", "end"), y, strict=True)) for y in x] for x in spans], kind)
            yield pa.RecordBatch.from_arrays([*columns, items], names=[*batch.schema.names, "personal_data"])

    return docs.mapInArrow(search, schema)


def _of(kind: str):
    return lambda item: item["kind"] == kind


def _listed(items: Column) -> Column:
    """Items as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = with_personal_data(documents(spark, folder).select("doc_id", "text")).drop("text")
    base = F.filter("personal_data", lambda x: x["kind"].isin(*BASE))
    counts = [F.size(F.filter("personal_data", _of(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))
