"""Token ids of whole text columns by a public tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tablecheck.llm.texts import LOWER, Words

#: Distinct words whose ids a worker keeps before it starts afresh.
CACHE_WORDS = 1_000_000
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: An apostrophe may begin a contraction, which belongs to the word before it.
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() and b != 0x27 for b in range(256)])


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    It suits tokenizers that ignore letter case, drop white space and never
    join a letter or digit with punctuation after it; the ids are then those
    of the text encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Add words, in the order of their codes."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        end = self.used + int(size.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(end, np.uint32)])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(encoded), np.uint32, end - self.used)
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.begin = np.insert(self.begin, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.used = end

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for a null."""
        words = Words(texts, LOWER, (_ALNUM, _PUNCTUATION))
        if len(self.codes) > CACHE_WORDS:
            self._clear()
        codes, one, which = np.unique(words.code, return_index=True, return_inverse=True)
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        known = at < len(self.codes)
        new[known] = self.codes[at[known]] != codes[known]
        if new.any():
            data = words.data.tobytes()
            self._learn(codes[new], [data[a:b].decode() for a, b in zip(words.start[one[new]], words.end[one[new]], strict=True)])
            at = np.searchsorted(self.codes, codes)
        begin, size = self.begin[at][which], self.size[at][which]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)]
        out = np.split(ids, np.concatenate([np.zeros(1, np.int64), ends])[words.first[1:-1]])
        if any(s.encode() in words.data.tobytes() for s in self.special):
            for i, text in enumerate(texts.to_pylist()):
                if text and any(s in text for s in self.special):
                    out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words while the worker lives."""
    return WordTokenizer(path)
