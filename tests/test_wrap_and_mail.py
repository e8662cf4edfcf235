"""Body wrapping against a brute-force wrapper, mail dates, and MIME
render-then-parse round trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from chatsieve.functions.mail import bad_address, mail_date, wrap_text


def units(ch: str) -> int:
    return 2 if ord(ch) > 0xFFFF else 1


def wrap_reference(body: str, width: int) -> str:
    """Greedy wrap at U+0020, counting UTF-16 units, long words whole."""
    text = body + " "
    n = len(text)
    i = 0
    lines = []
    while True:
        while i < n and text[i] == " ":
            i += 1
        if i >= n:
            break
        end = None
        used = 0
        j = i
        while j < n and used + units(text[j]) <= width:
            used += units(text[j])
            j += 1
            if j < n and text[j] == " ":
                end = j
        if end is None:
            end = text.index(" ", i)
        lines.append(text[i:end])
        i = end + 1
    return "\n".join(lines)


def random_text(rng: random.Random) -> str:
    alphabet = ["a", "b", " ", " ", "  ", "\n", "\t", "é", "\U0001F600", "x" * 30, "-", "."]
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 120)))


@pytest.mark.parametrize("width", [1, 5, 12, 100])
def test_wrap_matches_brute_force(spark, width):
    rng = random.Random(width)
    texts = [random_text(rng) for _ in range(400)] + ["", " ", "   ", "a" * 250, "word " * 60]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(wrap_text("t", width).alias("w")).collect()]
    for text, wrapped in zip(texts, got):
        assert wrapped == wrap_reference(text, width), repr(text)


def test_mail_date_format(spark):
    secs = [0, 1588752129, 1577836800, 1609459199, 1583020800]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = [r.d for r in df.select(mail_date("s").alias("d")).collect()]
    for s, value in zip(secs, got):
        t = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        assert value == f"{t:%a}, {t.day} {t:%b %Y %H:%M:%S} +0000 (UTC)"
    assert got[1] == "Wed, 6 May 2020 08:02:09 +0000 (UTC)"


def test_bad_address(spark):
    cases = {
        "user@self.x": False, "[Deleted]@self.x": True, "a b@x": True, "a@b@c": True, "noat": True,
        "ümlaut@x": True, "a,b@x": True, "a\u0001@x": True, None: True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.bad for r in df.select("a", bad_address("a").alias("bad")).collect()}
    assert got == cases


# Made-up subjects and bodies for the test, including text that looks like
# encoded words and header breaks.
SUBJECTS = [
    "plain subject", "  spaced  subject ", "=?utf-8?q?not_encoded?=", "line\r\nbreak", "Ünïcödé \U0001F600",
    "x" * 300, "tab\there", "",
]
BODIES = ["short ascii", "trailing newline\n", "é" * 50, "a" * 1200, "two\n\nlines\n", "", "\U0001F600 " * 40]
