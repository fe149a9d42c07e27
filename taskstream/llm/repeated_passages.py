"""Removing passages that occur more than once, found with full-text indexes.

Windows of consecutive words are dealt to shards by content: each goes with the smallest hash among
its runs of eight words, so equal windows meet in one shard, and neighbouring windows mostly travel
together as one segment. Segments whose smallest run occurs once in the corpus can't repeat and stay
out. Each shard indexes its distinct segments and reads them against the index.

A run that very many segments share, as of a line on every page of a site, would fill a shard without
bound. The windows of such segments are dealt out one by one, by a hash of all their words, and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.fm_index import FMIndex
from taskstream.llm.text import BASE, Chunk, chunks, mix, powers, runs_of_words, within_texts
from taskstream.workspace import stage

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_WORDS = 500_000

INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def segments(chunk: Chunk, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows around the same anchor: text, first word in it, windows, anchor, hash of the words."""
    words = chunk.word_hashes()
    span = window - ANCHOR_WORDS + 1
    anchors = least = runs_of_words(words, ANCHOR_WORDS)
    wide = 1  # least[i] is the smallest of so many anchors from i on
    while wide < span:
        step = min(wide, span - wide)
        least = np.minimum(least[: max(len(least) - step, 0)], least[step:])
        wide += step
    at = np.flatnonzero(within_texts(chunk, window))
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    anchor, text = least[at], chunk.word_text[at]
    # A segment ends where its first anchor leaves the window, even if an equal one follows.
    left = anchors[at[:-1]] == anchor[:-1]
    first = np.flatnonzero(np.concatenate([[True], left | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(first, len(at)))
    begin, end = at[first], at[first] + count + window - 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)))])
    inverse = np.ones(len(words), np.uint64)
    inverse[1:] = INVERSE
    inverse = np.cumprod(inverse, dtype=np.uint64)
    key = mix((total[end] - total[begin]) * inverse[begin] + count.astype(np.uint64))
    return text[first], begin - chunk.word_bounds[text[first]], count, anchor[first], key


def find_segments(docs: DataFrame, window: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids, texts = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            for chunk in chunks(batch.column("text")):
                text, start, count, anchor, key = segments(chunk, window)
                columns = [ids[chunk.first + text], texts[chunk.first + text], start, count, anchor.view(np.int64), key.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "start", "windows", "anchor", "segment"])

    return docs.mapInArrow(run, "doc_id long, text_key long, start long, windows long, anchor long, segment long")


def segment_texts(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of each distinct segment, read from the document that stands for it.

    Segments of a crowded anchor get ``keys`` instead, a hash of each window.
    """
    schema = pa.schema(
        [("anchor", pa.int64()), ("segment", pa.int64()), ("copies", pa.int64()), ("words", pa.string()), ("keys", pa.list_(pa.int64()))]
    )

    def run(batches):
        for batch in batches:
            asked = batch.column("asked")
            for chunk in chunks(batch.column("text")):
                data, _, begins = chunk.joined(np.ones(len(chunk.starts), bool))
                ends = begins + chunk.lengths
                data, rows, keys = data.tobytes(), [], None
                for first, own in zip(chunk.word_bounds, asked.slice(chunk.first, len(chunk)).to_pylist(), strict=False):
                    for s in own:
                        a = first + s["start"]
                        if s["crowded"]:
                            if keys is None:
                                keys = runs_of_words(chunk.word_hashes(), window).view(np.int64)
                            found = None, keys[a : a + s["windows"]]
                        else:
                            found = data[begins[a] : ends[a + s["windows"] + window - 2]].decode(), None
                        rows.append((s["anchor"], s["segment"], s["copies"], *found))
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    asked = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "segment", "copies", "start", "windows", "crowded")).alias("asked")
    )
    found = docs.join(asked, ["doc_id", "text_key"]).select("text", "asked")
    return found.mapInArrow(run, "anchor long, segment long, copies long, words string, keys array<long>")


def repeated_keys(texts: DataFrame) -> DataFrame:
    """Like ``repeated_windows``, for segments that have ``keys``."""
    windows = texts.select("anchor", "segment", "copies", F.posexplode("keys").alias("at", "key"))
    again = windows.groupBy("anchor", "key").agg(F.sum("copies").alias("places")).where("places > 1").select("anchor", "key")
    # Read back from a table, so that Spark can split the join where many segments share a window.
    again = stage(again, texts.sparkSession, "repeated-keys")
    return windows.join(again, ["anchor", "key"]).groupBy("anchor", "segment").agg(F.expr("bit_or(shiftleft(1L, at))").alias("mask"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Per segment with any, a mask of the windows that occur twice or more in the corpus."""

    def search(tables: list[pa.Table]) -> pa.RecordBatch:
        shard = pa.concat_tables(tables)
        words, sizes = [], []
        for chunk in chunks(shard.column("words")):
            words.append(chunk.word_hashes())
            sizes.append(np.diff(chunk.word_bounds))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        found = FMIndex(np.concatenate(words), bounds, window).occurrences()
        copied = np.repeat(shard.column("copies").to_numpy() > 1, np.diff(bounds))
        again = (found > 1) | (copied & (found > 0))
        place = np.arange(len(again)) - np.repeat(bounds[:-1], np.diff(bounds))
        mask = np.add.reduceat(np.where(again, 1 << np.minimum(place, 62), 0), bounds[:-1])
        hit = np.flatnonzero(mask)
        columns = [shard.column("anchor").to_numpy()[hit], shard.column("segment").to_numpy()[hit], mask[hit]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "segment", "mask"])

    def run(batches):
        # Whole anchors are indexed together, as many as make a shard.
        waiting: list[pa.Table] = []
        size = 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            anchors = batch.column("anchor").to_numpy()
            changes = [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1), len(anchors)]
            lengths = np.cumsum(np.full(len(anchors), window + ANCHOR_WORDS))
            if waiting and anchors[0] != waiting[-1].column("anchor")[-1].as_py() and size >= SHARD_WORDS:
                yield search(waiting)
                waiting, size = [], 0
            begin = 0
            for end in changes[:-1]:
                if size + lengths[end - 1] - (lengths[begin - 1] if begin else 0) >= SHARD_WORDS:
                    yield search([*waiting, rows.slice(begin, end - begin)])
                    waiting, size, begin = [], 0, end
            waiting.append(rows.slice(begin))
            size += int(lengths[-1] - (lengths[begin - 1] if begin else 0))
        if waiting:
            yield search(waiting)

    shards = texts.select("anchor", "segment", "copies", "words").repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(run, "anchor long, segment long, mask long")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any word of a passage that also stands somewhere else.

    A passage is ``window`` consecutive words of one document, compared exactly; "somewhere else"
    may be the same document, and no occurrence is spared. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the remaining words joined by single spaces. ``window`` lies between
    9 and 63.

    A null text has no words. Texts shorter than a window stay whole. Rows that repeat an id or a whole
    row are documents of their own; rows without an id are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    docs = docs.where("doc_id is not null")
    found = stage(find_segments(docs, window), spark, "segments")
    crowded = F.col("count") * (window + ANCHOR_WORDS) > SHARD_WORDS
    shared = found.groupBy("anchor").count().where(F.col("count") > 1).select("anchor", crowded.alias("crowded"))
    shared = stage(shared, spark, "shared-anchors")  # a table's side of a join lets Spark split common anchors
    found = stage(found.join(shared, "anchor"), spark, "shared-segments")
    distinct = found.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "text_key", "start", "windows", "crowded"))
    )
    texts = stage(segment_texts(docs, distinct, window), spark, "segment-texts")
    again = repeated_windows(texts.where("keys is null"), window).union(repeated_keys(texts.where("keys is not null")))
    again = stage(again, spark, "repeated-windows")
    places = found.join(again, ["anchor", "segment"]).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "mask")).alias("places"))

    def run(batches):
        for batch in batches:
            places = batch.column("places")
            for chunk in chunks(batch.column("text")):
                steps = np.zeros(len(chunk.starts) + 1, np.int64)
                own = places.slice(chunk.first, len(chunk))
                text = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
                start, mask = (own.flatten().field(i).to_numpy() for i in range(2))
                for bit in range(window - ANCHOR_WORDS + 1):
                    hit = mask >> bit & 1 == 1
                    at = chunk.word_bounds[text[hit]] + start[hit] + bit
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                keep = np.cumsum(steps)[:-1] == 0
                data, bounds, _ = chunk.joined(keep)
                words = np.diff(chunk.word_bounds)
                left = np.diff(np.concatenate([[0], np.cumsum(keep)])[chunk.word_bounds])
                texts = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(words), pa.array(words - left), texts.cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    joined = docs.join(places, ["doc_id", "text_key"], "left").select("doc_id", "text", "places")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
