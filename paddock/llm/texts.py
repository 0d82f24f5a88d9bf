"""Words and word shingles of whole texts as 64-bit hashes, many texts at a time."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORDS = re.compile(r"\w+")

#: Words that a worker process remembers something of, at 200 to 400 bytes each; beyond it only the latest texts' words stay.
CACHED_WORDS = 250_000


def lowered(text: str) -> str:
    """``text`` in lower case, each character in its place."""
    return text.replace("İ", "I").lower()


class WordHashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, texts: list[str], least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the lower-cased words of all texts in one array, and each text's number.

        A text of some words but fewer than ``least`` is filled up with empty words.
        """
        words, sizes = [], []
        for text in texts:
            own = WORDS.findall(lowered(text))
            if 0 < len(own) < least:
                own += [""] * (least - len(own))
            words += own
            sizes.append(len(own))
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update(zip(words, hashes.tolist()))
        return hashes, np.array(sizes, np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of each text, and each text's number of them."""
    own = np.maximum(sizes - width + 1, 0)
    if not own.sum():
        return np.empty(0, np.uint64), own
    joined = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(joined) + k]
    starts = np.cumsum(sizes) - sizes
    first = np.cumsum(own) - own
    return mix(joined[np.repeat(starts - first, own) + np.arange(own.sum())]), own
