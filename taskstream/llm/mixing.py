"""Mixing documents to target weights by iterative proportional fitting.

Documents are weighed by their tokens. The weights of all combinations of source, language and
topic are raked until every margin has its target share; documents are then sampled with the
probabilities that follow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.sampling import place
from taskstream.llm.text import LOWER, Chunk, chunks
from taskstream.llm.tokens import piece_counter
from taskstream.workspace import stage

OTHER = "other"
TOPICS = 8
PASSES = 20
SETTLED = 0.01
BUCKETS = 256
STEPS = 65535
MAX_LOSS = 0.02
DAMPING = 0.75


def word_profile(chunk: Chunk, hashes: np.ndarray) -> np.ndarray:
    """Per text, the direction of its word counts, with the words' hashes in 256 buckets and damped."""
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(chunk.word_text * BUCKETS + bucket, minlength=len(chunk) * BUCKETS)
    profile = np.sqrt(counts.reshape(len(chunk), BUCKETS))
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


def profile_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``id``, ``source``, ``lang``, number of tokens and word profile (as 16-bit integers) of each document."""

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                keys = [batch.column(c).slice(chunk.first, len(chunk)) for c in ("id", "source", "lang")]
                hashes = chunk.word_hashes(LOWER)
                steps = np.rint(word_profile(chunk, hashes) * STEPS).astype(np.uint16)
                tokens = piece_counter(tokenizer).count(chunk, hashes)
                columns = [*keys, pa.array(tokens, pa.int64()), pa.array([x.tobytes() for x in steps], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "source", "lang", "tokens", "profile"])

    return docs.mapInArrow(run, "id long, source string, lang string, tokens long, profile binary")


def profiles_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint16).reshape(-1, BUCKETS).astype(np.int64)


@dataclass
class Topics:
    """Clusters of word use, apart from what is common to a language."""

    usual: dict[str, np.ndarray]  # the mean profile of each language
    centres: np.ndarray

    def rest(self, batch: pa.RecordBatch) -> np.ndarray:
        """How each profile differs from what is usual in its language."""
        none = np.zeros(BUCKETS, np.int64)
        return profiles_of(batch) - np.array([self.usual.get(x, none) for x in batch.column("lang").to_pylist()]).reshape(-1, BUCKETS)

    def of(self, rest: np.ndarray) -> np.ndarray:
        """The cluster of each profile."""
        return (rest @ self.centres.T).argmax(axis=1)


def totals(rows: DataFrame, labelled: Callable[[pa.RecordBatch], tuple[list, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sum of all vectors of each label. They are integers, so the order of the rows doesn't matter."""

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, vectors = labelled(batch)
            labels = np.array(labels, object)
            for label in set(labels):
                sums[label] = sums.get(label, 0) + vectors[labels == label].sum(axis=0)
        for label, total in sums.items():
            columns = [pa.array([str(label)] * len(total)), pa.array(np.arange(len(total))), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "place", "total"])

    found: dict[str, list[int]] = {}
    parts = rows.mapInArrow(run, "label string, place long, total long")
    for r in sorted(parts.groupBy("label", "place").agg(F.sum("total").alias("total")).collect()):
        found.setdefault(r.label, []).append(r.total)
    return {label: np.array(total) for label, total in found.items()}


def least_like(rows: DataFrame, topics: Topics) -> np.ndarray | None:
    """The direction of the profile that is least like all centres; the first by id if there is none yet."""

    def run(batches):
        for batch in batches:
            if len(batch):
                rest = topics.rest(batch)
                like = (rest @ topics.centres.T).max(axis=1, initial=-np.inf)
                ids = batch.column("id").to_numpy()
                at = np.lexsort([ids, like])[0]
                columns = [pa.array([like[at]]), pa.array([ids[at]]), pa.array([rest[at]], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["like", "id", "rest"])

    found = rows.mapInArrow(run, "like double, id long, rest array<long>").orderBy("like", "id").limit(1).collect()
    return np.array(found[0].rest) / max(np.linalg.norm(found[0].rest), 1) if found else None


def learn_topics(rows: DataFrame, topics: int = TOPICS) -> Topics:
    """Learns ``topics`` clusters from all documents that have tokens (rows of ``profile_documents``)."""
    rows = rows.where("tokens > 0")

    def by_language(batch):
        return batch.column("lang").to_pylist(), np.pad(profiles_of(batch), ((0, 0), (0, 1)), constant_values=1)

    usual = {x: np.rint(total[:-1] / total[-1]).astype(np.int64) for x, total in totals(rows, by_language).items()}
    found = Topics(usual, np.zeros((0, BUCKETS)))
    while len(found.centres) < topics and (centre := least_like(rows, found)) is not None:
        found = Topics(usual, np.vstack([found.centres, centre]))
    if not len(found.centres):
        return Topics(usual, np.zeros((1, BUCKETS)))

    def by_topic(batch):
        rest = found.rest(batch)
        return found.of(rest).tolist(), rest

    for _ in range(PASSES):
        centres = found.centres.copy()
        for topic, total in totals(rows, by_topic).items():
            if total.any():
                centres[int(topic)] = total / np.linalg.norm(total)
        moved = np.abs(centres - found.centres).max()
        found = Topics(usual, centres)
        if moved < SETTLED:
            break
    return found


def weigh(profiled: DataFrame, topics: Topics) -> DataFrame:
    """``id``, source, language, topic and number of tokens of each document."""

    def run(batches):
        for batch in batches:
            names = pa.array([f"topic{t}" for t in topics.of(topics.rest(batch))], pa.string())
            keys = [batch.column(c) for c in ("id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*keys, names, batch.column("tokens")], ["id", "source", "lang", "topic", "tokens"])

    return profiled.mapInArrow(run, "id long, source string, lang string, topic string, tokens long")


def rake(mass: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Factors for each cell of ``mass`` that give every margin its target shares, as far as cells allow.

    ``places`` has, for each margin, where in its targets each cell belongs.
    """
    fitted = mass / max(mass.sum(), 1e-12)
    for _ in range(rounds):
        before = fitted
        for at, target in zip(places, targets, strict=True):
            margin = np.bincount(at, fitted, len(target))
            want = np.where(margin > 0, target, 0)
            factor = np.where(margin > 0, want / max(want.sum(), 1e-12) / np.maximum(margin, 1e-300), 0)
            fitted = fitted * factor[at]
        if np.abs(fitted - before).max(initial=0) < 1e-9:
            break
    return np.divide(fitted, mass, out=np.zeros_like(fitted), where=mass > 0)


def scale(factor: np.ndarray, mass: np.ndarray, loss: float = MAX_LOSS) -> float:
    """The largest number by which all factors can grow while cutting them at 1 loses little of the sample."""
    low, high = 0.0, 1 / max(factor[factor > 0].min(initial=1), 1e-12)
    for _ in range(60):
        middle = (low + high) / 2
        cut = (np.minimum(middle * factor, 1) * mass).sum() < (1 - loss) * middle * (factor * mass).sum()
        low, high = (low, middle) if cut else (middle, high)
    return low


def mix_sources(
    docs: DataFrame,
    tokenizer: bytes,
    shares: dict[str, dict[str, float]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    seed: int = 7,
) -> DataFrame:
    """A sample of ``docs`` whose tokens have the target shares of sources, languages and topics.

    ``tokenizer`` is a sentence-piece model (see ``tokens.piece_tokenizer``), which counts the tokens.

    Without ``shares``, the targets follow from ``docs``: the shares of all sources, of all languages
    and of all topics are moved towards each other, each proportional to its tokens to the power of
    3/4. So a dominant source counts for less, whatever its name, and none is left out. Topics are
    eight clusters of word use within the languages.

    ``shares`` can map "source" or "lang" to target shares by value instead. Values that such a list
    doesn't name count together as "other", which gets what the listed shares leave of 1.

    As much is kept as the targets allow: a few combinations may be too scarce for their share, and
    those are kept whole as long as this costs the sample no more than 2 % of its tokens. A document's
    fate depends on its id, its combination and the seed alone, so a repeated run gives the same
    sample.

    Returns the columns of ``docs`` and ``sampling_weight`` (one over the document's chance), which
    replaces a column of that name. A null source or language is "other". Texts without a token
    share the chance of their combination, or stay if it has no tokens at all. Rows without an id
    can't be told apart and all stay, with weight 1. Rows that repeat an id stay or go together. The driver holds the table of combinations that
    occur, which grows with the number of sources and languages, not of documents.
    """
    shares = shares or {}

    def value(margin: str, column: str):
        name = F.col(column).cast("string")
        known = name.isin(*shares[margin]) if margin in shares else name.isNotNull()
        return F.when(known, name).otherwise(OTHER).alias(margin)

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        value("source", source_col),
        value("lang", lang_col),
        F.col(text_col).alias("text"),
    ).where("id is not null")
    profiled = stage(profile_documents(rows, tokenizer), docs.sparkSession, "word-profiles")
    weighed = stage(weigh(profiled, learn_topics(profiled)), docs.sparkSession, "document-weights")
    cells = sorted(weighed.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")).collect())

    mass = np.array([r.tokens for r in cells], float)
    places, targets = [], []
    for margin in ("source", "lang", "topic"):
        names, at = np.unique(np.array([r[margin] for r in cells], str), return_inverse=True)
        target = np.bincount(at, mass, len(names)) ** DAMPING
        if margin in shares:
            rest = max(1 - sum(shares[margin].values()), 0)
            target = np.array([shares[margin].get(n, rest) for n in names.tolist()])
        places.append(at)
        targets.append(target)
    factor = rake(mass, places, targets)
    chance = np.minimum(scale(factor, mass) * factor, 1)
    chances = {c: pa.array([r[c] for r in cells], pa.string()) for c in ("source", "lang", "topic")}
    chances["chance"] = pa.array([float(c) if r.tokens else 1.0 for r, c in zip(cells, chance, strict=True)], pa.float64())

    # An Arrow table reaches the executors without Python workers of its own.
    table = docs.sparkSession.createDataFrame(pa.table(chances))
    chosen = (
        weighed.join(table, ["source", "lang", "topic"])
        .where(place("id", seed) < F.col("chance"))
        .select(F.col("id").alias("chosen"), (1 / F.col("chance")).alias("weight"))
        .dropDuplicates(["chosen"])
    )
    # The input's columns travel in a struct, where their names can't clash with those used here.
    columns = [c for c in docs.columns if c != "sampling_weight"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(id_col).cast("long").alias("id"))
    found = rows.join(chosen, F.col("id") == F.col("chosen"), "left").where("chosen is not null or id is null")
    weight = F.coalesce("weight", F.lit(1.0)).alias("sampling_weight")
    return found.select(*(F.col("row").getField(c).alias(c) for c in columns), weight)
