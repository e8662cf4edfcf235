"""Plain loops that say what the distributed operators must return."""

from __future__ import annotations

import hashlib


def repeats(texts: dict[int, str | None], unit: str, length: int, earlier: bool) -> dict[int, tuple[int, int, int, str]]:
    """Units, units removed, stretches removed and the digest of what is kept."""
    raw = {k: (t or "").encode() for k, t in texts.items()}
    units = {k: t if unit == "bytes" else t.split() for k, t in raw.items()}
    first: dict[int, int] = {}
    count: dict[int, int] = {}

    def window(own, i):
        part = own[i:i + length]
        return hash(part if unit == "bytes" else tuple(part))

    for k in sorted(units):
        for i in range(len(units[k]) - length + 1):
            key = window(units[k], i)
            first.setdefault(key, k)
            count[key] = count.get(key, 0) + 1
    out = {}
    for k, own in units.items():
        gone = bytearray(len(own))
        for i in range(len(own) - length + 1):
            key = window(own, i)
            if first[key] < k if earlier else count[key] > 1:
                gone[i:i + length] = b"\1" * length
        left = [u for u, g in zip(own, gone, strict=True) if not g]
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(own), sum(gone), spans, hashlib.sha256(bytes(left) if unit == "bytes" else b" ".join(left)).hexdigest())
    return out
