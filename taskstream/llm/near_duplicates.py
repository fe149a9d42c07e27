"""Near-duplicate documents: circulant MinHash, banding and exact verification.

Each document is its set of distinct word shingles. Two random permutations give all signature
coordinates: the first scatters the shingles over a circle of 2^32 places, and the second ranks
them again after every turn of the circle by one place. Documents that agree in all coordinates
of a band become candidates, and every link is confirmed on the full sets.

Groups are never expanded into all pairs. Documents with equal sets count as one. In a bucket,
every member is first compared with one hub, which differs from band to band; members that these
links have joined need no further comparison. What is left apart is compared only where two
documents share one of the shingles that are rarest among them, as every linked pair does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.components import connected_components
from taskstream.llm.text import LOWER, Chunk, chunks, mix, powers, runs_of_words
from taskstream.workspace import stage

BANDS = 32
BAND_ROWS = 5
SIMILARITY_PERCENT = 80

SIGNATURE_SCHEMA = "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"


def shingle_sets(chunk: Chunk, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    hashes = chunk.word_hashes(LOWER)
    runs = runs_of_words(hashes, words)
    for a, b in zip(chunk.word_bounds[:-1], chunk.word_bounds[1:], strict=True):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            yield mix(np.array([(hashes[a:b] * powers(b - a)).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def circulant_signature(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The MinHash signature of each set, none of them empty: shape (sets, coordinates)."""
    places = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((coordinates, len(sets)), np.uint32)
    x, shifted = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, np.uint32(k), out=x)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=shifted)
            np.bitwise_xor(x, shifted, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=shifted)
        np.bitwise_xor(x, shifted, out=x)
        out[k] = np.minimum.reduceat(x, begins)
    return out.T


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(parts.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set and the keys of its bands."""

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in chunks(batch.column("text")):
                sets = list(shingle_sets(chunk, words))
                filled = [s for s in sets if len(s)]
                keys = iter(band_keys(circulant_signature(filled, bands * rows), bands) if filled else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(chunk.first, len(chunk)),
                        batch.column("text_key").slice(chunk.first, len(chunk)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
                )

    return docs.mapInArrow(run, SIGNATURE_SCHEMA)


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have the similarity asked for."""

    def run(batches):
        @lru_cache(maxsize=64)  # a hub meets many documents in a row
        def set_of(text: str) -> np.ndarray:
            return next(shingle_sets(next(chunks(pa.array([text]))), words))

        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
                s, t = set_of(x), set_of(y)
                common = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * common >= percent * (len(s) + len(t) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def sharing_rare_shingles(member: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of different components that can still have the similarity asked for.

    ``member`` has ``doc_id``, ``component`` and ``outside``; a pair has at least one document that
    is ``outside``. With its shingles put in one order for all, rarest first, a document that has to
    share ``o`` of its ``n`` shingles with another shares one of the first ``n - o + 1``. What sets a
    document apart from its group comes first, so few pairs remain, and none with a link is lost.
    """

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                sets = [s.view(np.int64) for s in shingle_sets(chunk, words)]
                ids = np.repeat(batch.column("doc_id").slice(chunk.first, len(chunk)).to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets))], ["doc_id", "shingle"])

    held = texts.join(member.select("doc_id"), "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingle long")
    held = stage(held, texts.sparkSession, "shingles")
    common = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ordered = (
        held.join(common, "shingle", "left")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("all"))
        .withColumn("n", F.size("all"))
    )
    # The other one has at least ``percent`` percent of the shingles, all of them shared.
    first = F.slice("all", 1, F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    first = ordered.select("doc_id", "n", F.posexplode(first).alias("place", "one")).where("one.holders > 1")
    first = first.join(member, "doc_id").select("doc_id", "component", "outside", "n", "place", "one.shingle")
    first = stage(first, texts.sparkSession, "rare-shingles")

    x, y = first.where("outside").alias("x"), first.alias("y")
    shared = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent))
    return (
        x.join(y, "shingle")
        .where("x.component <> y.component and (not y.outside or x.doc_id < y.doc_id)")
        .where((F.col("x.place") <= F.col("x.n") - shared) & (F.col("y.place") <= F.col("y.n") - shared))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    rows: int = BAND_ROWS,
) -> DataFrame:
    """Per document, the group of near copies that it belongs to.

    Returns ``doc_id``, ``n_shingles`` (size of the set of distinct ``words``-word shingles, A-Z
    taken as a-z), ``component_id`` (smallest id reachable over links) and ``kept`` (whether it is
    that document). Two documents are linked if the intersection of their sets is at least
    ``percent`` percent of the union. A text with fewer words is one shingle. A null or empty text
    has no shingles and no links. Ids are integers; rows without an id are left out. Rows that repeat
    an id are documents of their own, and each gets the group of its own text. Other columns are ignored.

    With the default 32 bands of 5 coordinates, a pair at the very limit of 80 % is missed once in
    300,000 times; pairs further above it less often.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    docs = docs.where("doc_id is not null")
    signed = stage(signatures(docs, words, bands, rows), spark, "signatures")
    # Each distinct set is a node with a number of its own; the document with the smallest id stands for it.
    first = F.min(F.struct("doc_id", "text_key", "n_shingles", "bands")).alias("first")
    distinct = signed.where("n_shingles > 0").groupBy("set_key").agg(first)
    distinct = stage(distinct.select("set_key", F.monotonically_increasing_id().alias("node"), "first.*"), spark, "distinct-sets")
    banded = distinct.select(F.col("node").alias("doc_id"), "n_shingles", F.explode("bands").alias("key"))

    # In a bucket, the id nearest to the bucket's key is the hub: another one in every band.
    hubs = (
        banded.groupBy("key")
        .agg(F.min(F.col("doc_id").bitwiseXOR(F.col("key"))).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", F.col("hub").bitwiseXOR(F.col("key")).alias("hub"))
    )
    # Read back from a table, so that Spark can split the join where very many documents share a bucket.
    shared = stage(banded.join(stage(hubs, spark, "hubs"), "key"), spark, "shared-buckets")
    candidates = distinct.join(shared.select(F.col("doc_id").alias("node")).distinct(), "node", "left_semi")
    texts = docs.join(candidates.select("doc_id", "text_key", "node"), ["doc_id", "text_key"])
    texts = stage(texts.dropDuplicates(["node"]).select(F.col("node").alias("doc_id"), "text"), spark, "candidate-texts")

    # First each document with its smallest hub, then with the hubs that it is still apart from.
    to_hub = shared.where("doc_id <> hub").select(F.col("doc_id").alias("b"), F.col("hub").alias("a")).distinct()
    first = to_hub.groupBy("b").agg(F.min("a").alias("a"))
    links = stage(verified(first, texts, words, percent), spark, "links")
    groups = connected_components(links)
    second = apart(to_hub.join(first, ["a", "b"], "left_anti"), groups)
    links = links.unionAll(stage(verified(second, texts, words, percent), spark, "links"))
    groups = stage(connected_components(links), spark, "groups")

    # What one bucket still holds in several groups may have links that no hub shows.
    member = shared.join(groups, shared.doc_id == groups.node, "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = member.groupBy("key", "component").count()
    mixed = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
    member = member.join(mixed.where("n > 1").select("key", "main"), "key")
    member = member.groupBy("doc_id", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    member = stage(member, spark, "mixed-buckets")
    third = stage(sharing_rare_shingles(member, texts, words, percent), spark, "last-candidates")
    seen = to_hub.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    third = third.join(seen, ["a", "b"], "left_anti")
    links = links.unionAll(stage(verified(third, texts, words, percent), spark, "links"))

    same = connected_components(links)
    linked = distinct.select("set_key", "node", "doc_id").join(same, "node")
    smallest = stage(linked.groupBy("component").agg(F.min("doc_id").alias("component_id")), spark, "smallest-ids")
    linked = linked.join(smallest, "component").select("set_key", "component_id")
    alone = distinct.join(same, "node", "left_anti").select("set_key", F.col("doc_id").alias("component_id"))
    # Read back from a table, so that Spark can split the join where very many documents are equal.
    groups = stage(linked.unionAll(alone), spark, "groups-of-sets")
    members = signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return members.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that ``groups`` has not joined."""
    a = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    b = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")
