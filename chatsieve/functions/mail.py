"""Mail columns: message id, sender address, Date header and body wrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.config import WRAP_WIDTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_id(created_utc: Column | str = "created_utc", domain: Column | str = "domain") -> Column:
    """created_utc as a decimal string, '@', domain. Not unique: posts of the
    same second in the same domain share it."""
    return F.concat(_col(created_utc).cast("string"), F.lit("@"), _col(domain))


def sender_address(author: Column | str = "author", domain: Column | str = "domain") -> Column:
    """author@domain, case kept. Null when either part is null (unlike
    concat_ws, which would skip the null)."""
    return F.concat(_col(author), F.lit("@"), _col(domain))


def mail_date(created_utc: Column | str = "created_utc") -> Column:
    """Epoch seconds as an RFC 5322 Date value in UTC, e.g.
    'Wed, 6 May 2020 08:02:09 +0000 (UTC)'.

    Built from the calendar day and the second of the day, so the result does
    not depend on the session or machine time zone.
    """
    secs = _col(created_utc).cast("long")
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.concat(F.date_format(day, "EEE, d MMM yyyy"), F.lit(" "), clock, F.lit(" +0000 (UTC)"))


# Placeholder appended to every code point outside the Basic Multilingual
# Plane while wrapping, so that the regex (which counts code points) counts such
# a character as its two UTF-16 units. U+FFFF is a noncharacter and never
# occurs in interchanged text.
_WIDE_MARK = "￿"


def wrap_text(body: Column | str, width: int = WRAP_WIDTH, separator: str = "\n") -> Column:
    """Greedy word wrap at spaces to lines of at most ``width`` UTF-16 units.

    Spaces (U+0020 only) between lines are dropped; a word longer than the
    width stays whole on its own line; other characters, newlines included,
    are ordinary characters. A body of spaces only gives ''.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    text = F.concat(_col(body), F.lit(" "))
    marked = F.regexp_replace(text, "([\\x{10000}-\\x{10FFFF}])", "$1" + _WIDE_MARK)
    pieces = F.regexp_extract_all(
        marked, F.lit(f"(?s) *+([^ ].{{0,{width - 1}}}|[^ ]+) "), 1
    )
    # Only the added marks go: the text may hold that character itself.
    return F.regexp_replace(F.array_join(pieces, separator), "([\\x{10000}-\\x{10FFFF}])" + _WIDE_MARK, "$1")


_ADDRESS_SPECIALS = '()<>\\[\\]:;,\\\\"'


def bad_address(address: Column | str) -> Column:
    """True when the address cannot be written as a plain mail address:
    white space, a control or non-ASCII character, one of ()<>[]:;,\\" or
    not exactly one '@'. Null addresses are bad as well."""
    a = _col(address)
    return (
        a.isNull()
        | a.rlike(f"[\\s\\p{{Cntrl}}[^\\x00-\\x7F]{_ADDRESS_SPECIALS}]")
        | (F.size(F.split(a, "@", -1)) != 2)
    )
