"""Token ids of whole texts from a ``tokenizers`` file, with repeated words encoded once.

The vocabulary's white space only separates: no token spans it, so a text's ids
are the ids of its words in order.  Words are looked up in a bounded
cache, and the tokenizer encodes those that it lacks.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from dataward.llm.words import text_slices

END_ID = 1
CACHE_WORDS = 1_200_000
SLICE_BYTES = 1 << 19

# marks that may end a word; the tokenizer keeps a run of them apart from the letters before
_MARKS = b".,|;:!?*#$%&)\"-"


def _stem(word: bytes) -> tuple[bytes, bytes] | None:
    """The lower-case letters and the closing marks that make up a plain Latin word; None for any other word."""
    letters = word.rstrip(_MARKS)
    if letters.isalpha():
        return letters.lower(), word[len(letters):]
    if letters.isascii():
        return None
    text = letters.decode()
    return (text.lower().encode(), word[len(letters):]) if text.isalpha() and max(text) <= "ÿ" else None


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes Arrow string columns to 32-bit ids, each text ended by ``END_ID``; a null text is empty."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self._whole = Tokenizer.from_file(path)
        # lower-case ASCII letters need no normalising and no splitting beyond white space
        self._letters = Tokenizer.from_file(path)
        self._letters.normalizer = normalizers.Sequence([])
        self._letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        size = self._whole.get_vocab_size()
        self._ends = np.array([(self._whole.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, its end id included."""
        end = np.uint32(END_ID).tobytes()
        cache, found = self._cache, []
        for start, stop in text_slices(texts, SLICE_BYTES):
            if len(cache) > CACHE_WORDS:
                cache.clear()
            part = texts.slice(start, stop - start).cast(pa.binary()).to_pylist()
            split = [x.split() if x else [] for x in part]
            self._learn(set().union(*split).difference(cache))
            found += [b"".join(map(cache.__getitem__, words)) + end for words in split]
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Put words into the cache."""
        cache = self._cache
        stems = {word: _stem(word) for word in words}
        new = {x[0] for x in stems.values() if x and x[0] not in cache}
        self._learn_letters([x for x in new if x.isascii()], self._letters)
        self._learn_letters([x for x in new if not x.isascii()], self._whole)
        for mark in {x[1] for x in stems.values() if x and x[1] not in cache}:
            cache[mark] = self._one(mark)
        for word, found in stems.items():
            cache[word] = cache[found[0]] + cache[found[1]] if found else self._one(word)

    def _one(self, word: bytes) -> bytes:
        return np.array(self._whole.encode(word.decode(), add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn_letters(self, words: list[bytes], tokenizer) -> None:
        """Put words of letters into the cache: encoded together, each ends at its one word-end token."""
        for at in range(0, len(words), 64):
            some = words[at:at + 64]
            ids = np.array(tokenizer.encode(b" ".join(some).decode(), add_special_tokens=False).ids, np.uint32)
            stops = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
            data = ids.tobytes()
            self._cache.update(zip(some, [data[a:b] for a, b in zip([0, *stops], stops)], strict=True))


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """This process's encoder for a vocabulary file, so that later tasks find its cache filled."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
