"""Text expressions: HTML cell text, identifiers and strict parsing of filed values."""

from __future__ import annotations

import html
import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of a string.
_EDGE_SPACE = r"^(?U)\s+|(?U)\s+$"
# What stands in a tag behind its name; a quoted attribute value may hold ">".
TAG_REST = r"""(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+>"""
_MARKUP = rf"(?s)<!--.*?-->|<{TAG_REST}"

# Numeric text a JSON value may carry: optional sign, digits, fraction, exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def unicode_trim(col: Column) -> Column:
    """Remove Unicode white space at both ends; inner white space is kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_markup(col: Column) -> Column:
    return F.regexp_replace(col, _MARKUP, "")


def _named_references() -> dict[str, str]:
    """HTML5 named character references (``amp;`` -> ``&``), from the standard library's table."""
    return dict(html.entities.html5)


_REFERENCE = r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)"
# Names that are also valid without a semicolon; the longest one at the start of a word counts.
_OPEN_NAMES = "|".join(sorted((x for x in html.entities.html5 if not x.endswith(";")), key=lambda x: (-len(x), x)))
# Numbers 128 to 159 mean the characters that Windows-1252 has there.
_WINDOWS = {chr(k): bytes([k]).decode("cp1252", "ignore") or chr(k) for k in range(0x80, 0xA0)}
_NAMED = None


_PAIR_SEP = "\u0002"
_KEY_SEP = "\u0001"


def _named_map() -> Column:
    """The named references as one map constant.

    The table is passed as a single string literal split by ``str_to_map``
    (control characters separate the pairs), so the plan holds one constant
    instead of thousands of literal nodes.
    """
    global _NAMED
    if _NAMED is None:
        _NAMED = _PAIR_SEP.join(f"{k}{_KEY_SEP}{v}" for k, v in sorted(_named_references().items()))
    return F.str_to_map(F.lit(_NAMED), F.lit(_PAIR_SEP), F.lit(_KEY_SEP))


def _code_point(digits: Column, base: int) -> Column:
    """The character of a number in a reference; U+FFFD for NUL, surrogates and out of range."""
    short = F.regexp_replace(digits, "^0+(?=.)", "")
    cp = F.when(F.length(short) <= 7, F.conv(short, base, 10).cast("int")).otherwise(F.lit(0))
    valid = cp.between(1, 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    # Control characters and non-characters stand for nothing.
    void = (
        cp.between(1, 8) | (cp == 11) | cp.between(14, 31) | (cp == 127)
        | cp.between(0xFDD0, 0xFDEF) | (cp.bitwiseAND(0xFFFE) == 0xFFFE)
    )
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, cp).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    return F.when(valid & void, F.lit("")).otherwise(F.translate(char, "".join(_WINDOWS), "".join(_WINDOWS.values())))


def _decode_reference(ref: Column, named: Column) -> Column:
    digits = F.regexp_extract(ref, "([0-9a-fA-F]+);?$", 1)
    name = ref.substr(F.lit(2), F.length(ref) - 1)
    opening = F.regexp_extract(name, f"^(?:{_OPEN_NAMES})", 0)
    rest = name.substr(F.length(opening) + 1, F.length(name))
    return (
        F.when(ref.rlike("^&#[xX]"), _code_point(digits, 16))
        .when(ref.startswith("&#"), _code_point(digits, 10))
        .otherwise(F.coalesce(F.element_at(named, name), F.concat(F.element_at(named, opening), rest), ref))
    )


def decode_entities(col: Column) -> Column:
    """Decode HTML character references (``&amp;``, ``&#233;``, ``&#x2014;``) in the JVM.

    As in browsers, numbers may have any length, the semicolon may be missing behind a number or one
    of the older names, and unknown names stay as written.
    """
    named = _named_map()
    refs = F.regexp_extract_all(col, F.lit(_REFERENCE), 0)
    pieces = F.split(col, _REFERENCE)
    decoded = F.transform(refs, lambda r: _decode_reference(r, named))
    tail = F.zip_with(decoded, F.slice(pieces, 2, F.size(pieces)), lambda a, b: F.concat(a, b))
    joined = F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))
    return F.when(col.contains("&"), joined).otherwise(col)


def cell_text(col: Column) -> Column:
    """Visible text of an HTML fragment: markup removed, references decoded, ends trimmed."""
    return unicode_trim(decode_entities(strip_markup(col)))


def pad_cik(col: Column) -> Column:
    """Left-pad a company id with zeros to ten characters; longer ids stay as they are."""
    return F.when(F.length(col) < 10, F.lpad(col, 10, "0")).otherwise(col)


def cik_from_text(col: Column) -> Column:
    """First run of ASCII digits, padded to ten; NULL when the text has no digit."""
    return pad_cik(F.regexp_substr(col, F.lit("[0-9]+")))


def cik_from_file_name(col: Column) -> Column:
    """The ten digits of a ``CIK<10 digits>.json`` document name, else NULL."""
    return F.regexp_substr(col, F.lit(r"(?<=^CIK)[0-9]{10}(?=\.json$)"))


def normalize_ticker(col: Column) -> Column:
    return F.translate(col, ".", "-")


def parse_int(col: Column) -> Column:
    """Integer value of integer text, else NULL."""
    return F.when(col.rlike(_INTEGER), col.try_cast("int"))


def parse_number(col: Column) -> Column:
    """Double value of numeric text, else NULL (no NaN or infinity spellings)."""
    return F.when(col.rlike(_NUMBER), col.try_cast("double"))


def parse_iso_date(col: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text that names a real day, else NULL."""
    return F.when(col.rlike(_ISO_DATE), col.try_cast("date"))
