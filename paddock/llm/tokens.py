"""Token ids of whole texts, looked up for whatever stands between white space."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paddock.llm.texts import CACHED_WORDS

#: Texts in these characters split, lower-case and normalise word by word.
#: (U+001C to U+001F are white space for Python only.)
PLAIN = re.compile("[\x00-\x1b -įı-ſ]*")

#: How the vocabulary cuts text into words: contractions, letter runs, single
#: digits, runs of anything else but white space; and line ends.
WORD = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d"
    "|[a-zA-ZªµºÀ-ÖØ-öø-ſ]+"
    "|[0-9²³¹¼½¾]"
    "|\n"
    "|[^\t-\r \x85\xa0a-zA-Z0-9ªµº²³¹¼½¾À-ÖØ-öø-ſ]+")


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON of a tokenizer; ``path`` is its file, by default ``name`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: Stands for the white space after a chunk while its words are looked up; no vocabulary has this id.
BREAK = 0xFFFFFFFF


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    A vocabulary with word ends never merges across white space, so the ids
    of a text are those of the chunks between white space in turn.  Every
    different chunk of the given texts is looked up once, word by word, and new
    words are encoded once.  Other vocabularies, special-token strings and
    characters beyond Latin go to the tokenizer as whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = json.loads(vocabulary)["model"].get("end_of_word_suffix") == "</w>"
        vocab = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.ids: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words, a hundred to a text; word ends tell their ids apart."""
        for k in range(0, len(words), 10_000):
            part = words[k:k + 10_000]
            data = b"".join(self.whole([" ".join(part[i:i + 100]) for i in range(0, len(part), 100)]))
            stops = np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 1
            if len(stops) == len(part):
                at = [0, *(stops * 4).tolist()]
                self.ids.update(zip(part, (data[a:b] for a, b in zip(at, at[1:]))))
            else:
                self.ids.update(zip(part, self.whole(part)))

    def look_up(self, chunks: np.ndarray) -> bytes:
        """The ids of all chunks in a row, a ``BREAK`` after each."""
        words = WORD.findall("".join(f"{chunk}\n" for chunk in chunks))
        new = set(words) - self.ids.keys() - {"\n"}
        self.learn(list(new))
        self.ids["\n"] = np.array([BREAK], "<u4").tobytes()
        found = b"".join(map(self.ids.__getitem__, words))
        if len(self.ids) > CACHED_WORDS:
            self.ids = {word: self.ids[word] for word in words}
        return found

    def by_chunk(self, texts: list[str]) -> Iterator[bytes]:
        """Encode texts of ``PLAIN`` characters."""
        lists = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
        chunks, offsets = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
        del lists
        ids = np.frombuffer(self.look_up(chunks.dictionary.to_numpy(zero_copy_only=False)), "<u4")
        starts = np.append(0, np.flatnonzero(ids == BREAK) + 1)
        sizes = np.diff(starts) - 1
        for text in range(len(texts)):
            chunk = chunks.indices[offsets[text]:offsets[text + 1]].to_numpy()
            own = sizes[chunk]
            ends = np.cumsum(own)
            yield ids[np.repeat(starts[chunk] - ends + own, own) + np.arange(own.sum())].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        plain = [PLAIN.fullmatch(t) is not None and "<|" not in t for t in texts]
        encoded = self.by_chunk([t if p else "" for t, p in zip(texts, plain)])
        return [own if p else self.whole([t])[0] for t, own, p in zip(texts, encoded, plain)]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a worker process, which keeps what it knows from task to task."""
    return TextEncoder(vocabulary)
