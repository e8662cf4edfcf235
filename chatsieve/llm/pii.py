"""Personal data in texts, in SQL functions only: regular expressions propose
spans, checksums confirm them, and nearby words adjust their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "tax_id")
BASE_KINDS = KINDS[:4]

# Possessive forms of plain patterns: the same leftmost matches, found in one
# pass over the text however long a run of letters or digits is. A new match
# may begin where the last one ended (\G) or where a run begins.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3}+)?+(?![A-Za-z0-9])"
TAX_ID = r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])"

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write)",
    "ip": r"(?i)\b(ip|address|host|server|login)",
    "card": r"(?i)\b(card|visa|credit|debit|payment|pay)",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|contact)",
    "iban": r"(?i)\b(iban|account|bank|transfer)",
    "tax_id": r"(?i)\b(ssn|social security|tax|taxpayer|insurance)",
}
#: Score of a confirmed span without helpful words near it, and what such words add.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "tax_id": 0.3}
CONTEXT_GAIN = 0.3


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, letters as 10 to 35 and
    the first four characters moved to the end."""
    packed = F.regexp_replace(iban, " ", "")
    turned = F.concat(packed.substr(F.lit(5), F.length(packed)), packed.substr(1, 4))
    value = F.transform(F.split(turned, ""), lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48))
    return F.aggregate(value, F.lit(0), lambda s, v: (s * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, span: Column) -> Column:
    size = F.length(_digits(span))
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: span.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        "card": lambda: size.between(13, 19) & passes_luhn(_digits(span)),
        "phone": lambda: size.between(9, 15),
        "iban": lambda: passes_mod97(span),
        "tax_id": lambda: ~span.rlike(r"^(000|666|9..)|-00-|-0000$"),
    }[kind]()


def _spans(kind: str, pattern: str, hint: str, near: int) -> Column:
    """Confirmed matches as (kind, start, end, score); positions in code
    points, counted from the lengths of the pieces between the matches."""
    text = F.col("_text")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,span:string>>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("span"))
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["span"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("all")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["gap"]) + F.length(p["span"])).alias("at"),
            F.concat(s["all"], F.array(F.struct(
                (s["at"] + F.length(p["gap"])).alias("start"),
                (s["at"] + F.length(p["gap"]) + F.length(p["span"])).alias("end"),
                p["span"].alias("span")))).alias("all")))["all"]
    helped = lambda x: text.substr(  # the span with ``near`` characters on either side
        F.greatest(x["start"] - near, F.lit(0)) + 1, x["end"] - x["start"] + 2 * near).rlike(CONTEXT[kind])
    scored = F.transform(F.filter(placed, lambda x: _confirmed(kind, x["span"])), lambda x: F.struct(
        F.lit(kind).alias("kind"),
        x["start"].cast("bigint").alias("start"),
        x["end"].cast("bigint").alias("end"),
        F.least(F.lit(1.0), F.lit(PRIOR[kind]) + F.when(helped(x), CONTEXT_GAIN).otherwise(0.0)).alias("score")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return F.when(text.rlike(hint), scored).otherwise(none)


def with_personal_data(docs: DataFrame, min_score: float = 0.5, near: int = 40, text: str = "text",
                       into: str = "personal_data") -> DataFrame:
    """``docs`` with an array column ``into`` (a column of that name is
    replaced) of structs (kind, start, end, score), by kind and then start;
    ``end`` is exclusive and both count code points.

    E-mail addresses, IP addresses, card numbers and phone numbers are kept
    whatever their score; account numbers and tax ids need ``min_score``, so a
    bare ``123-45-6789`` counts only near words such as "tax" or "ssn". Spans
    of one kind never overlap. A null text counts as empty and has no spans.
    """
    out = docs.drop(into)
    df = out.select(F.struct(*[F.col(f"`{c}`") for c in out.columns]).alias("_row"),
                    F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    kinds = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, CARD), "phone": (PHONE, r"\+[0-9]"),
             "iban": (IBAN, IBAN), "tax_id": (TAX_ID, TAX_ID)}
    found = [_spans(kind, *kinds[kind], near) for kind in KINDS]
    found = [s if kind in BASE_KINDS else F.filter(s, lambda x: x["score"] >= min_score)
             for kind, s in zip(KINDS, found, strict=True)]
    return df.select("_row.*", F.concat(*found).alias(into))
