"""Token ids of whole texts, for tokenizers that treat every word by itself.

Such a tokenizer gives a text the ids of its white-space separated words, one after another. A
word is therefore encoded once per worker and looked up afterwards, which is several times faster
than encoding texts.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taskstream.llm.text import LOWER, Chunk, chunks

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
KNOWN_WORDS = 1_000_000
ENCODED_WORDS = 8192

# A tokenizer that prepares texts like this tokenizes a run of letters by itself, whatever mark follows.
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
LETTERS_APART = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def word_tokenizer(path: str | None = None) -> str:
    """The definition of a word-wise tokenizer, read from ``path``.

    By default, the word-level BPE file of the folder that ``TOKENIZER_DIR`` names. The text (a few
    MB at most) travels to the workers with the job, so they need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)).read_text(encoding="utf-8")


def piece_tokenizer(path: str | None = None) -> bytes:
    """A sentence-piece model, read from ``path`` or by default from the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)).read_bytes()


class PieceCounter:
    """Counts the tokens of words under a sentence-piece model, and encodes each word it hasn't met once.

    Words are lower-cased (A-Z) and known by their hashes; when there are too many, all are forgotten.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.known, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, chunk: Chunk, hashes: np.ndarray) -> np.ndarray:
        """How many tokens the words of each text have; ``hashes`` are those of ``chunk.word_hashes(LOWER)``."""
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != distinct
        if new.any():
            if len(self.known) + len(distinct) > KNOWN_WORDS:
                self.known, self.sizes = self.known[:0], self.sizes[:0]
                at, new = np.zeros(len(distinct), np.int64), np.ones(len(distinct), bool)
            text, word_at = LOWER[chunk.data].tobytes(), first[new]
            begins = chunk.starts[word_at]
            words = [text[a:b].decode() for a, b in zip(begins.tolist(), (begins + chunk.lengths[word_at]).tolist(), strict=True)]
            sizes = []
            for i in range(0, len(words), ENCODED_WORDS):
                sizes += map(len, self.processor.encode(words[i : i + ENCODED_WORDS], num_threads=1))
            self.known, self.sizes = np.insert(self.known, at[new], distinct[new]), np.insert(self.sizes, at[new], sizes)
        sizes = self.sizes[np.searchsorted(self.known, distinct)][word] if len(word) else np.zeros(0, np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[chunk.word_bounds])


@lru_cache(maxsize=1)
def _in_use(kind: type, definition: str | bytes):
    """What a worker process used last. It keeps no other tokenizer, nor the words met with it."""
    return kind(definition)


def piece_counter(model: bytes) -> PieceCounter:
    """The worker process's counter."""
    return _in_use(PieceCounter, model)


def cuts_after_letters(definition: str) -> str | None:
    """A pattern of places where a space changes no id: between a letter and a mark, both ASCII.

    None if the tokenizer prepares texts in a way for which this isn't known. Characters of its
    special tokens aren't taken for marks, as a space would break such a token.
    """
    made = json.loads(definition)
    if made.get("normalizer") != NORMALIZER or made.get("pre_tokenizer") != LETTERS_APART:
        return None
    special = "".join(t["content"] for t in made.get("added_tokens", []))
    marks = "".join(rf"\{c}" for c in string.punctuation if c not in special)
    return f"([A-Za-z])([{marks}])"


def text_hashes(texts: pa.LargeStringArray) -> np.ndarray:
    """A 64-bit hash of each text; the texts have one word at most."""
    found = [np.zeros(0, np.uint64)]
    for chunk in chunks(texts):
        hashes = np.zeros(len(chunk), np.uint64)
        hashes[chunk.word_text] = chunk.word_hashes()
        found.append(hashes)
    return np.concatenate(found)


class WordEncoder:
    """Looks words up among those met before; forgets them all when there are too many.

    Where the tokenizer allows it, marks are cut off the words that they follow, so that a word is
    the same one before a comma, a stop and a space.

    Words and their ids are kept in a few flat arrays, as Python objects would take several times
    the memory. A word is found by its hash and then compared, so words that share a hash get their own ids.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cuts = cuts_after_letters(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # of all words, sorted by hash
        self.words = pa.array([], pa.large_string())
        self.lists = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.LargeStringArray, hashes: np.ndarray) -> None:
        sizes, ids = [], []
        for first in range(0, len(words), ENCODED_WORDS):
            part = words.slice(first, ENCODED_WORDS).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words])
        self.lists = pa.concat_arrays([self.lists, pa.LargeListArray.from_arrays(ends, np.concatenate(ids))])

    @property
    def slots(self) -> dict[str, int]:
        """The words met so far, and where the ids of each are in ``lists``."""
        return {word: place for place, word in enumerate(self.words.to_pylist())}

    def _places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Where the ids of each of these distinct words are in ``lists``."""
        if len(self.words) + len(words) > KNOWN_WORDS:
            self._forget()
        hashes, places, new = text_hashes(words), np.zeros(len(words), np.int64), np.ones(len(words), bool)
        if len(self.words):
            places[:] = self.places[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
            new = pc.not_equal(self.words.take(pa.array(places)), words).to_numpy(zero_copy_only=False)
        if new.any():
            places[new] = len(self.words) + np.arange(new.sum())
            self._learn(words.filter(pa.array(new)), hashes[new])
        return places

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin and end. A null text has none."""
        texts = column.cast(pa.large_string()).fill_null("")
        if self.cuts:
            texts = pc.replace_substring_regex(texts, self.cuts, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        if not len(coded.dictionary):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        places = self._places(coded.dictionary)
        found = self.lists.take(pa.array(places[coded.indices.to_numpy()]))
        ends = found.offsets.to_numpy()
        return found.flatten().to_numpy(), ends[bounds - bounds[0]] - ends[0]


def encoder(definition: str) -> WordEncoder:
    """The worker process's encoder."""
    return _in_use(WordEncoder, definition)


def encoded(column: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """The ids of each text of a column, in order."""
    for chunk in chunks(column):
        ids, bounds = encoder(definition).encode(column.slice(chunk.first, len(chunk)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]
