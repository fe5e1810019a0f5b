"""Personal data: the anchored parsers against plain pattern searches, and redaction."""

import hashlib
import os
import random
import re
import time

import pytest

from marginlens.llm.personal_data import BASE, documents_personal_data, luhn, personal_spans, redacted, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def searched(text):
    """The four fixed kinds by searching the whole text for each pattern."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 12 <= len(number) <= 19 and luhn(number)
                or kind == "phone" and 9 <= len(number) <= 15
            ):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], BASE.index(x[0])))


def test_fixed_kinds_equal_a_plain_search_on_random_text():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@@", ".", "1", "25", "255", "256", "0000012", "+", "+1", "-", " ", "(", ")", "é", "4111111111111111", "x@y.z", "\n", "🎉"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert [x for x in personal_spans(text) if x[0] in BASE] == searched(text), text


@pytest.mark.parametrize(
    ("text", "expected"),
    [  # invented account data
        ("password=3da3a2ce706927ddf6 x", ["3da3a2ce706927ddf6"]),
        ('token = "0641917ea4e9feb9cda83477"', ["0641917ea4e9feb9cda83477"]),
        ("see ftp://me:pw@host.org/", ["me:pw"]),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", ["GB82 WEST 1234 5698 7654 32"]),
        ("IBAN: GB83 WEST 1234 5698 7654 32.", []),
        ("IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFF", ["DE89 3704 0044 0532 0130 00"]),
        ("IBAN: DE88 3704 0044 0532 IBAN GB82 WEST 1234 5698 7654 32", ["GB82 WEST 1234 5698 7654 32"]),
        ("IBAN DE89370400440532013000 BIC COBADEFFXXX", ["DE89370400440532013000"]),
        ("IBAN: GB82 WEST 1234 5698 7654 32 SWIFT CODE WESTGB2L", ["GB82 WEST 1234 5698 7654 32"]),
        ("Account no. 1234-5678 closed", ["1234-5678"]),
        ("the account of 1990 and a token gesture", []),
    ],
)
def test_announced_items(text, expected):
    assert [text[a:b] for kind, a, b in personal_spans(text) if kind not in BASE] == expected


def test_redaction_replaces_items_once():
    text = "mail a.b@c.de or 10.0.0.1!"
    assert redacted(text, personal_spans(text)) == "mail [EMAIL] or [IP]!"


def test_rows_and_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, None, "k"), (1, "", None), (None, "a@b.c", "k"), (None, "a@b.c", "k")], "doc_id long, text string, personal_data string")
    got = with_personal_data(docs, redact=True).collect()
    assert sorted(str(r.text) for r in got) == ["", "None", "[EMAIL]", "[EMAIL]"]
    assert sorted(len(r.personal_data) for r in got) == [0, 0, 1, 1]
    assert with_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_equals_a_plain_search(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = documents_personal_data(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        found = searched(texts[row.doc_id])
        assert [row[f"n_{k}"] for k in BASE] == [sum(x[0] == k for x in found) for k in BASE]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()


@pytest.mark.parametrize("text", ["7" * 1_000_000, "1." * 500_000, "token=" * 150_000, "4 4-" * 200_000, "a@" * 300_000])
def test_long_runs_take_time_in_proportion(text):
    started = time.process_time()
    found = personal_spans(text + " 10.0.0.1")
    assert ("ip", len(text) + 1, len(text) + 9) in found
    assert time.process_time() - started < 60
