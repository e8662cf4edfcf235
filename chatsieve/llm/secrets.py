"""Credentials in texts, whole or in parts.

Some secrets are plain by their form: labelled passwords, cloud access keys, long
hexadecimal strings. Others look like any word or number until their
counterparts stand nearby: a user name, the password for it, and the server it
opens. Such weak parts are reported only where they complement each other,
which an interval join over the parts of a text decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Roles of a part in a credential.
IDENTIFIER, SECRET, ENDPOINT = 0, 1, 2
_SET = r"""["']?\x20*[:=]"""
_VALUE = rf"""{_SET}\x20*["']?"""
_SECRET_LABEL = "password|passwd|secret|token|api_?key"
_USER_LABEL = "user(?:_?name)?|login|account|client_id|access_key_id"
#: Kinds that are secrets by themselves: role, pattern, group to measure and its least length.
BASE = {
    "assign": (SECRET, re.compile(rf"((?ai:{_SECRET_LABEL})){_VALUE}([A-Za-z0-9+/_.=-]+)"), 2, 8),
    "access": (IDENTIFIER, re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (SECRET, re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Kinds that count only beside their counterparts.
WEAK = {
    "user": (IDENTIFIER, re.compile(rf"\b(?ai:{_USER_LABEL}){_VALUE}[A-Za-z0-9._@+-]{{2,64}}")),
    "key": (SECRET, re.compile(
        rf"\b(?ai:pass|pwd|pin|passphrase|private_key|access_key|auth){_VALUE}[^\s\"']{{4,128}}"
        r"|(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
        r"[A-Za-z0-9+/_-]{20,128}={0,2}(?![A-Za-z0-9+/_=-])")),
    "endpoint": (ENDPOINT, re.compile(
        r"\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]{3,256}"
        rf"|\b(?ai:host|server|endpoint){_VALUE}[A-Za-z0-9._:/-]{{3,256}}")),
}
KINDS = (*BASE, *WEAK)
#: Every text with something to report has a match: a secret by itself or an identifier, without which weak parts don't count.
_CANDIDATE = rf"(?i:{_SECRET_LABEL}|{_USER_LABEL}){_SET}|AKIA|[0-9a-f]{{32}}"
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")


@dataclass(frozen=True)
class LinkRules:
    """Parts belong together if they start at most ``reach`` characters apart
    with no blank line between them."""

    reach: int = 300


def may_hold_secrets(texts: pa.Array) -> pa.Array:
    """Which texts need a full search, from one fast pass; null for a null text."""
    return pc.match_substring_regex(texts, _CANDIDATE)


def _parts(text: str) -> list[tuple[int, int, int, int]]:
    """Kind, start, end and role of every part, weak ones included. A weak part
    that overlaps a secret by itself is left out."""
    found = []
    for kind, (role, pattern, group, least) in enumerate(BASE.values()):
        found += [(kind, *m.span(), role) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = sorted((start, end) for _, start, end, _ in found)
    for kind, (role, pattern) in enumerate(WEAK.values(), len(BASE)):
        at = 0
        for m in pattern.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                found.append((kind, *m.span(), role))
    return found


def _near(starts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether any of the sorted ``starts`` lies in each closed interval."""
    return np.searchsorted(starts, high, "right") > np.searchsorted(starts, low)


def linked(parts: np.ndarray, scopes: np.ndarray, reach: int) -> np.ndarray:
    """Which parts (rows of kind, start, end, role) of a text to report. Secrets
    by themselves always count. A weak identifier needs a secret in reach, a
    weak secret an identifier, an endpoint both. ``scopes``: where scopes begin."""
    start = parts[:, 1]
    scope = np.searchsorted(scopes, start, "right") - 1
    low = np.maximum(start - reach, scopes[scope])
    high = np.minimum(start + reach, np.append(scopes[1:], np.iinfo(np.int64).max)[scope] - 1)
    beside = [_near(np.sort(start[parts[:, 3] == role]), low, high) for role in (IDENTIFIER, SECRET)]
    needs_identifier, needs_secret = parts[:, 3] != IDENTIFIER, parts[:, 3] != SECRET
    return (parts[:, 0] < len(BASE)) | ((beside[IDENTIFIER] | ~needs_identifier) & (beside[SECRET] | ~needs_secret))


def with_secrets(docs: DataFrame, rules: LinkRules = LinkRules()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``secrets``, an array of
    ``kind``, ``start`` and ``end`` (characters, end exclusive) by start, then in
    the order of ``KINDS``.

    ``docs`` has the columns ``doc_id`` and ``text``; others are ignored. A null
    or empty text has no secrets; repeated rows are judged one by one. All parts
    of a credential are in one text, so texts are not shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(KINDS, object)
        for batch in batches:
            spans, counts = [np.zeros((0, 4), np.int64)], []
            texts = batch.column("text")
            for value, searched in zip(texts, may_hold_secrets(texts).to_pylist(), strict=True):
                if not searched:
                    counts.append(0)
                    continue
                text = value.as_py()
                parts = np.array(sorted(_parts(text), key=lambda p: (p[1], p[0])), np.int64).reshape(-1, 4)
                if (parts[:, 0] >= len(BASE)).any():
                    scopes = np.array([0, *[m.end() for m in _SCOPE_END.finditer(text)]])
                    parts = parts[linked(parts, scopes, rules.reach)]
                spans.append(parts)
                counts.append(len(parts))
            every = np.concatenate(spans)
            fields = [pa.array(names[every[:, 0]], pa.string()), pa.array(every[:, 1]), pa.array(every[:, 2])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "secrets": pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))})

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")
