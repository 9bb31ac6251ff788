"""Token ids of many texts at once, from a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tether.llm.words import release_memory, words_of

END = 2  # id that closes every document
CACHED_WORDS = 1_000_000  # a full cache starts anew

# The byte-level alphabet: visible Latin-1 characters stand for themselves, the
# other bytes for the characters from code 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")


def word_bpe_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TokenEncoder:
    """Encodes Arrow batches of texts; each distinct word is split once.

    That holds for tokenizers that drop white space, so that a text's ids are
    its words' ids in order; others encode whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = whole("so it\nis") == whole("so") + whole("it") + whole("is")
        self.direct = False
        self.direct = self.by_word and all(self._split(w) == whole(w) for w in ("Straße", "naïve,", "THE!!", "Éa###", "of"))
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of slot k in ids, after a leading 0
        self.used = 0

    def _split(self, word: str) -> list[int] | None:
        """Ids of letters and the marks after them, past the tokenizer's own normalisation."""
        match = _LETTERS_THEN_MARKS.fullmatch(word)
        if not match or "Σ" in word or not word.isascii() and not unicodedata.is_normalized("NFC", word):
            return None
        letters, marks = match[1].lower(), match[2]
        if not letters.isalpha():
            return None
        letters = letters.encode().decode("latin-1").translate(_ALPHABET)
        model = self.tokenizer.model
        return [t.id for piece in (letters, marks) if piece for t in model.tokenize(piece)]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = [self._split(w) if self.direct else None for w in words]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        flat = np.fromiter((i for ids in found for i in ids), np.uint32)
        ends = self.ends[self.used] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        while ends[-1] > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while self.used + len(ends) >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.ids[self.ends[self.used] : ends[-1]] = flat
        self.ends[self.used + 1 : self.used + 1 + len(ends)] = ends
        self.slots.update(zip(hashes, range(self.used, self.used + len(ends))))
        self.used += len(ends)

    def encode(self, texts: pa.Array, end: int | None = END) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none), ``end`` after each, and where each text's ids begin and end."""
        if not self.by_word:
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)]
            counts = np.array([len(x) for x in lists], np.int64)
            flat = np.fromiter((i for ids in lists for i in ids), np.uint32)
        else:
            words = words_of(texts)
            kinds, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.slots) + len(kinds) > CACHED_WORDS:
                self._clear()
            keys = kinds.tolist()
            new = [k for k, h in enumerate(keys) if h not in self.slots]
            if new:
                raw = words.data.tobytes()
                spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
                self._learn([keys[k] for k in new], [raw[a:b].decode() for a, b in spans])
            slot = np.fromiter((self.slots[h] for h in keys), np.int64, len(keys))[which]
            begins = self.ends[slot]
            sizes = self.ends[slot + 1] - begins
            total = np.append(0, np.cumsum(sizes))
            flat = self.ids[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])]
            counts = np.diff(total[words.first])
        bounds = np.append(0, np.cumsum(counts))
        if end is not None:
            flat = np.insert(flat, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
        return flat.astype(np.uint32, copy=False), bounds


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """One encoder a process and file, so that tasks share its words."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Give back this process's cached words, for steps that follow the tokenising and need the memory."""
    _encoders.clear()
    release_memory()
