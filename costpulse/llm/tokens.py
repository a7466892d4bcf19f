"""Token ids of many texts, encoding each distinct word once.

For tokenizers that drop white space, the ids of a text are those of its words
one after another, so a task looks words up and runs the tokenizer on new ones only.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costpulse.llm.batches import ragged, strings

#: Words of Latin letters, then ASCII punctuation: the tokenizer's pre-processing splits these in two.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\\[-`{-~]*)")
PROBES = ("word", "Word,", "Élan...", "naïve", "X", "(no)", "it's", "a1b", "--", "über!?")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable letter that byte-level tokenizers use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes string columns with a ``tokenizers`` file that drops white space.

    ``max_words`` bounds the words remembered between calls; beyond it, all are forgotten.
    """

    def __init__(self, path: str, max_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.letters = byte_letters()
        whole = self.tokenizer.encode(" \n".join(("", *PROBES, "")), add_special_tokens=False).ids
        parts = [self._encode_whole([w])[0] for w in PROBES]
        if whole != [i for ids in parts for i in ids]:
            raise ValueError(f"{path}: this tokenizer's ids depend on the white space between words")
        self.direct = all(self._encode_plain(w) in (None, ids) for w, ids in zip(PROBES, parts))
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.flat, self.starts, self.lengths = array("I"), array("q"), array("i")

    def _encode_whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_plain(self, word: str) -> list[int] | None:
        """Ids straight from the BPE model where pre-processing is only lower-casing and one split."""
        match = PLAIN_WORD.fullmatch(word)
        if not match:
            return None
        ids = []
        for part in match.groups():
            if part:
                text = part.lower()
                if not text.isascii():
                    text = "".join([self.letters[b] for b in text.encode()])
                ids += [t.id for t in self.tokenizer.model.tokenize(text)]
        return ids

    def _learn(self, words: list[str]) -> None:
        plain = [self._encode_plain(w) if self.direct else None for w in words]
        rest = iter(self._encode_whole([w for w, ids in zip(words, plain) if ids is None]))
        for word, ids in zip(words, plain):
            ids = next(rest) if ids is None else ids
            self.slots[word] = len(self.starts)
            self.starts.append(len(self.flat))
            self.lengths.append(len(ids))
            self.flat.extend(ids)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each word of ``texts`` its slot, and the number of words up to each text's end."""
        split = pc.ascii_split_whitespace(strings(texts))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) + len(distinct) > self.max_words:
            self._forget()
        self._learn([w for w in distinct if w not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        return slots[coded.indices.to_numpy()], split.offsets.to_numpy()[1:].astype(np.int64)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word, and the number of words up to each text's end."""
        slots, ends = self.words(texts)
        return np.array(self.lengths, np.int32)[slots], ends

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and where each text's ids end.

        With ``end_id``, that id follows each text.
        """
        slots, word_ends = self.words(texts)
        lengths = np.array(self.lengths, np.int32)[slots]
        ids = np.array(self.flat, np.uint32)[ragged(np.array(self.starts, np.int64)[slots], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[word_ends]
        if end_id is not None:
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        return ids, ends


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that a worker process keeps from one task to the next."""
    return WordEncoder(path)
