"""Aligning the tokens of two tokenizers by the bytes that they cover.

All tokens of both are sorted by where they start. A running maximum of their ends shows where one
ends without another reaching further: there both tokenizers cut the text, and a new group begins.
Within a group, each pair of tokens that overlap is a link.

No token of either tokenizer runs from a word into the space before the next one, so a text's words
are tokenized by themselves, and each distinct word of a chunk only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from taskstream.llm.text import chunks
from taskstream.workspace import stage

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 20
ENCODED_WORDS = 5_000
MAX_IDS = 1 << 16  # a pair of ids is one 32-bit number


@dataclass(frozen=True)
class TokenizerFiles:
    """A byte-level BPE tokenizer's definition, and a sentence-piece model with byte fallback."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def read(folder: str | None = None) -> TokenizerFiles:
        """The two files of a folder, by default the one that ``TOKENIZER_DIR`` names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"])
        return TokenizerFiles((path / BYTE_LEVEL).read_text(encoding="utf-8"), (path / PIECES).read_bytes())


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and those from U+0100 on for the others.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, files: TokenizerFiles):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(files.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=files.pieces)
        byte = byte_of_character()
        names = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(byte[c] for c in name) if byte.keys() >= set(name) else b""
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if max(len(self.a_bytes), len(self.b_bytes)) > MAX_IDS:
            raise ValueError(f"a vocabulary has more than {MAX_IDS} ids")
        self.sizes = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]
        #: Each id as text, followed by what stands between tokens, sides and groups.
        self.labels = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(MAX_IDS)], pa.large_string())

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of words that begin with a space; none if a tokenizer changes the word."""
        a_ids, b_ids = [], []
        for some in batched(words, ENCODED_WORDS):
            a = [e.ids for e in self.a.encode_batch_fast(list(some), add_special_tokens=False)]
            b = self.b.encode([w[1:] for w in some], num_threads=1)  # it adds the space itself
            for word, x, y in zip(some, a, b, strict=True):
                data = word.encode()
                same = b"".join([self.a_bytes[i] for i in x]) == data == b"".join([self.b_bytes[i] for i in y])
                a_ids.append(x if same else [])
                b_ids.append(y if same else [])
        return a_ids, b_ids


@lru_cache(maxsize=1)
def tokenizer_pair(files: TokenizerFiles) -> TokenizerPair:
    """One pair per worker process."""
    return TokenizerPair(files)


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: intervals that overlap, directly or through others, share one."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    return group


@dataclass
class AlignedWords:
    """What is known of each of several words; a word that can't be aligned has no tokens."""

    counts: np.ndarray  # per word: tokens of A, tokens of B, groups
    links: pa.LargeListArray  # A's id * 2^16 + B's id
    groups: pa.LargeStringArray  # "a1,a2|b1;a3|b2,b3;"

    @staticmethod
    def of(words: list[str], pair: TokenizerPair) -> AlignedWords:
        encoded = pair.encode(words)
        count = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in encoded]
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
        ends = [np.cumsum(size[ids]) for size, ids in zip(pair.sizes, (a_ids, b_ids), strict=True)]
        starts = [e - size[ids] for e, size, ids in zip(ends, pair.sizes, (a_ids, b_ids), strict=True)]
        group = coalesce(np.concatenate(starts), np.concatenate(ends))

        first, last = np.searchsorted(ends[1], starts[0], "right"), np.searchsorted(starts[1], ends[0], "left")
        overlaps = last - first
        before = np.cumsum(overlaps) - overlaps
        partner = np.arange(overlaps.sum()) + np.repeat(first - before, overlaps)
        links = np.repeat(a_ids, overlaps) * MAX_IDS + b_ids[partner]
        words_of = [np.repeat(np.arange(len(words)), c) for c in count]
        per_word = np.bincount(words_of[0], overlaps, len(words)).astype(np.int64)

        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order = np.lexsort((side, group))  # stable, so tokens of a side stay in order
        group, side = group[order], side[order]
        ending = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(order)]
        labels = pair.labels.take(pa.array(np.concatenate([a_ids, b_ids])[order] + MAX_IDS * ending * (1 + side)))
        word = np.concatenate(words_of)[order]
        new = np.append(True, group[1:] != group[:-1])[: len(order)]
        tokens = np.concatenate([[0], np.cumsum(count[0] + count[1])])
        _, places, data = labels.buffers()
        text = np.frombuffer(places, np.int64)[tokens]
        return AlignedWords(
            np.stack([*count, np.bincount(word[new], minlength=len(words))]),
            pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(per_word)]), links),
            pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(text), data),
        )


def words_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin in texts that begin with a space each, up to the end of the last text.

    A word begins at a space that follows something else and precedes no white space. Where
    neither is certain from the bytes beside the space, the word goes on.
    """
    after = np.append(data[1:], 0)
    before = np.insert(data[:-1], 0, 0)
    seen, letter = (before > 0x20) & (before < 0x7F), ((after > 0x20) & (after < 0x7F)) | ((after > 0xC2) & (after < 0xE0))
    begins = (data == 0x20) & (before != 0x20) & (letter | (seen & (after > 0x7F)))
    begins[bounds[:-1]] = True
    return np.append(np.flatnonzero(begins), bounds[-1])


def align_tokens(docs: DataFrame, files: TokenizerFiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens under both tokenizers, in groups that cover the same bytes.

    Both encode a space and the text, without special tokens. Columns: ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of the first, then of the
    second tokenizer), ``pairs`` and ``times`` (the document's distinct linked ids, ``a * 65536 + b``,
    and how often each is linked), and ``block``, a number shared by neighbouring documents.

    A text has no tokens if it is null or empty, or if a tokenizer doesn't give its bytes back.
    Repeated rows and null ids are returned as they come. Other columns are ignored.
    """
    schema = (
        "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    )

    def run(batches) -> Iterator[pa.RecordBatch]:
        pair, block = tokenizer_pair(files), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in chunks(batch.column("text"), CHUNK_BYTES):
                begins = words_of(chunk.data, chunk.bounds)
                words = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(chunk.data))
                coded = words.dictionary_encode()
                known, word = AlignedWords.of(coded.dictionary.to_pylist(), pair), coded.indices.to_numpy()
                text = np.searchsorted(chunk.bounds, begins[:-1], "right") - 1
                broken = np.bincount(text[known.counts[0][word] == 0], minlength=len(chunk)) > 0
                word, text = word[~broken[text]], text[~broken[text]]
                counts = [np.bincount(text, c[word], len(chunk)).astype(np.int64) for c in known.counts]

                links = known.links.take(pa.array(word))
                of_text = np.repeat(text, links.value_lengths().to_numpy())
                n_links = np.bincount(of_text, minlength=len(chunk))
                distinct, times = np.unique(of_text << 32 | links.flatten().to_numpy(), return_counts=True)
                ends = np.searchsorted(distinct >> 32, np.arange(len(chunk) + 1)).astype(np.int32)

                groups = known.groups.take(pa.array(word))
                _, places, data = groups.buffers()
                places = np.frombuffer(places, np.int64)[np.searchsorted(text, np.arange(len(chunk) + 1))]
                joined = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(places), data)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(chunk), block)),
                        ids.slice(chunk.first, len(chunk)),
                        *map(pa.array, [*counts, n_links]),
                        pc.utf8_rtrim(joined, ";").cast(pa.string()),
                        pa.ListArray.from_arrays(ends, distinct & 0xFFFFFFFF),
                        pa.ListArray.from_arrays(ends, times),
                    ],
                    [c.split()[0] for c in schema.split(", ")],
                )
                block += 1

    text = F.concat(F.lit(" "), F.coalesce(text_col, F.lit("")))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds how common each document's links are in all documents, in place of ``pairs`` and ``times``.

    A pair of ids counts once for each document that links it. ``count_sum`` adds these counts over
    all links of the document. ``n_best`` counts its links whose pair is the most common one of
    the first tokenizer's id, ties included.

    ``aligned`` comes from ``align_tokens``; it may have lost columns or gained others. Counts travel
    once per block of documents, not once per document.
    """
    spark = aligned.sparkSession
    aligned = stage(aligned, spark, "aligned-documents")
    own = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").count()
    own = stage(own, spark, "linked-pairs")
    counts = own.groupBy("pair").agg(F.sum("count").alias("documents"))
    # No id has more partners than the other vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 16)))
    counts = stage(counts.withColumn("best", F.col("documents") == highest), spark, "pair-counts")
    wanted = own.drop("count").join(counts, "pair")

    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times", "n_best", "count_sum")]
    names = [f.name for f in kept]

    def score(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        key = pairs.column("pair").to_numpy()
        order = np.argsort(key)
        lists = docs.column("pairs").combine_chunks()
        at = order[np.searchsorted(key, lists.flatten().to_numpy(), sorter=order)]
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        text = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        sums = []
        for column in ("best", "documents"):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, text, times * pairs.column(column).to_numpy()[at])
            sums.append(pa.array(total))
        return pa.Table.from_arrays([*(docs.column(n) for n in names), *sums], [*names, "n_best", "count_sum"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(score, schema)
