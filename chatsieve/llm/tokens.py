"""Token ids of whole texts, computed once per distinct word."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatsieve.llm.arrays import Texts, spread

#: Distinct words whose ids a worker keeps between batches.
KEPT_WORDS = 2_000_000
#: Bytes of text encoded at once. Each takes some 40 bytes of memory meanwhile.
SLICE = 2 << 20
#: New words given to the tokenizer at once: each takes about a kilobyte until its ids are read.
NEW_WORDS = 4096


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins
    words across it, so the ids of a text are those of its words in turn."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words in ascending order, and where their ids are; the last entry is no word.
        self.known, self.slots = np.array([np.iinfo(np.int64).max]), np.array([-1])
        self.ids, self.starts = array("I"), array("q", [0])  # no view of them outlives a call

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids before each text."""
        starts, ends, first = texts.words()
        words = pa.array(texts.byte_hasher().of(starts, ends).view(np.int64)).dictionary_encode()
        order = np.argsort(words.dictionary.to_numpy())
        keys, rank, seen = words.dictionary.to_numpy()[order], np.empty_like(order), np.empty_like(order)
        rank[order] = np.arange(len(order))
        which = rank[words.indices.to_numpy()]
        seen[which] = np.arange(len(which))
        if len(self.known) + len(keys) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.known, keys)
        slot = np.where(self.known[at] == keys, self.slots[at], -1)
        new = np.flatnonzero(slot < 0)
        if len(new):
            slot[new] = np.arange(len(new)) + len(self.starts) - 1
            self.known, self.slots = np.insert(self.known, at[new], keys[new]), np.insert(self.slots, at[new], slot[new])
            for a in range(0, len(new), NEW_WORDS):
                some = seen[new[a:a + NEW_WORDS]]
                strings = [texts.data[i:j].tobytes().decode() for i, j in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                for found in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False):
                    self.ids.extend(found.ids)
                    self.starts.append(len(self.ids))
        slot = slot[which]
        begins, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        lengths = begins[slot + 1] - begins[slot]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return ids[spread(begins[slot], lengths)], before[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` behind each text's ids."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))
