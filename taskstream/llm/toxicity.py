"""Toxic text: many weak voters, a generative model of their votes, and a linear classifier.

Lexicon voters are words and word beginnings that labelled toxic documents hold far more often
than clean ones; pattern voters look at capitals, exclamation marks and symbols. The label model
estimates how often each voter speaks up on toxic and on clean documents and how far voters repeat
each other, without trusting any of them, the human label included. A logistic regression then
learns from the model's posterior labels and scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.sampling import per_class
from taskstream.llm.text import LOWER, Chunk, chunks

SAMPLE_PER_CLASS = 4000
LEXICON_VOTERS = 512
PREFIXES = [4, 5, 6, 7]
MIN_DOCUMENTS = 3
LABEL_ACCURACY = 0.98

UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
EXCLAMATION = np.arange(256) == ord("!")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
PATTERNS = [(UPPER, 0.3), (EXCLAMATION, 0.02), (SYMBOL, 0.05)]


def terms(chunk: Chunk) -> np.ndarray:
    """Hashes of each word and its beginnings: one row per kind."""
    return np.stack([chunk.word_hashes(LOWER), *chunk.prefix_hashes(PREFIXES, LOWER)])


def pattern_votes(chunk: Chunk) -> np.ndarray:
    """Which patterns each text shows: one column per pattern."""
    size = np.maximum(np.diff(chunk.bounds), 1)
    return np.stack([chunk.per_text(marks[chunk.data]) > share * size for marks, share in PATTERNS], axis=1)


def lexicon_votes(chunk: Chunk, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text and an entry of the sorted ``lexicon`` that it holds."""
    near = np.zeros(1 << 16, bool)  # passes few words on to the exact search
    near[lexicon & np.uint64(0xFFFF)] = True
    found = terms(chunk)
    kind, word = np.nonzero(near[found & np.uint64(0xFFFF)])
    value = found[kind, word]
    at = np.minimum(np.searchsorted(lexicon, value), len(lexicon) - 1)
    hit = lexicon[at] == value
    pairs = np.unique(chunk.word_text[word[hit]] * len(lexicon) + at[hit])
    return pairs // len(lexicon), pairs % len(lexicon)


def mine_lexicon(sample: DataFrame, size: int) -> np.ndarray:
    """The terms that tell toxic from clean documents best, sorted; at most ``size``."""

    def run(batches):
        kept = {0: [], 1: []}
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                found = terms(chunk)
                for i, (a, b) in enumerate(zip(chunk.word_bounds[:-1], chunk.word_bounds[1:], strict=True)):
                    kept[int(labels[chunk.first + i])].append(np.unique(found[:, a:b]))
        for label, values in kept.items():  # a share of the bounded sample
            value, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *values]), return_counts=True)
            zero = np.zeros(len(value), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), pa.array(count if label else zero), pa.array(zero if label else count)],
                ["term", "toxic", "clean"],
            )

    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return np.zeros(0, np.uint64)
    counts = sample.select("label", "text").mapInArrow(run, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = F.log((F.col("toxic") + 0.1) / (totals.toxic + 1) / ((F.col("clean") + 0.1) / (totals.clean + 1)))
    best = counts.where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("gain", F.col("toxic") * ratio).where(ratio > 1)
    rows = best.orderBy(F.desc("gain"), "term").limit(size).select("term").collect()
    return np.sort(np.array([r.term for r in rows], np.int64).view(np.uint64))


def label_model(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 5) -> np.ndarray:
    """The chance that each document is toxic, given its row of ``votes`` and its human label.

    Expectation maximisation over two classes. Voters that agree more than the class explains count
    as correlated, and their evidence is shared out among them.
    """
    votes = votes.astype(np.float64)
    posterior = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    by_label = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
    for _ in range(rounds):
        evidence, residual, total = np.log(np.average(posterior, weights=weights) / np.average(1 - posterior, weights=weights)) + by_label, 0, 0
        rates = []
        for share in (posterior * weights, (1 - posterior) * weights):
            rate = (share @ votes + 0.05) / (share.sum() + 1)
            rates.append(rate)
            apart = (votes - rate) * np.sqrt(share)[:, None]
            residual, total = residual + apart.T @ apart, total + (share @ (votes - rate) ** 2)
        correlation = residual / np.sqrt(np.outer(total, total) + 1e-12)
        own = 1 / np.maximum(np.clip(correlation, 0, 1).sum(axis=0), 1)
        yes, no = np.log(rates[0] / rates[1]) * own, np.log((1 - rates[0]) / (1 - rates[1])) * own
        evidence = evidence + votes @ (yes - no) + no.sum()
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, weights: np.ndarray, penalty: float = 0.02, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (target - p)) - ridge * beta
        curve = (x.T * (weights * np.maximum(p * (1 - p), 1e-3))) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-3:
            break
    return beta


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    coefficients: np.ndarray  # of the lexicon, the patterns and the intercept

    def score(self, chunk: Chunk) -> np.ndarray:
        """The chance that each text is toxic."""
        total = pattern_votes(chunk) @ self.coefficients[len(self.lexicon) : -1] + self.coefficients[-1]
        if len(self.lexicon):
            text, entry = lexicon_votes(chunk, self.lexicon)
            total = total + np.bincount(text, self.coefficients[entry], len(chunk))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learns from the documents that ``labels`` (``id_col``, ``label_col`` 0 or 1) marks.

    About 4,000 documents of each class are used, chosen by id, and all if there are fewer. Their
    texts stay on the executors; the driver gets the votes. Null labels and labels without a
    document are ignored. Without examples of both classes, the model scores every text 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    chosen, counts = per_class(labels.where("label in (0, 1)"), "id", "label", SAMPLE_PER_CLASS)
    # The ids are a bounded sample, so every executor can hold them.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    lexicon = mine_lexicon(sample, LEXICON_VOTERS)

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                patterns = pattern_votes(chunk)
                held: list[list[int]] = [[len(lexicon) + j for j in np.flatnonzero(p)] for p in patterns]
                for text, entry in zip(*lexicon_votes(chunk, lexicon), strict=True) if len(lexicon) else ():
                    held[text].append(int(entry))
                label = batch.column("label").slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([label, pa.array(held, pa.list_(pa.int32()))], ["label", "votes"])

    rows = sample.select("label", "text").mapInArrow(run, "label int, votes array<int>").collect()
    label = np.array([r.label for r in rows], np.int64)
    if len(set(label)) < 2:
        return ToxicityModel(lexicon[:0], np.array([0.0] * len(PATTERNS) + [-30.0]))
    votes = np.zeros((len(rows), len(lexicon) + len(PATTERNS)), bool)
    for i, r in enumerate(rows):
        votes[i, r.votes] = True
    size = np.bincount(label)
    weights = np.where(label == 1, counts[1] / size[1], counts[0] / size[0])
    weights *= len(rows) / weights.sum()
    return ToxicityModel(lexicon, fit_linear(votes, label_model(votes, label, weights), weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, ``doc_id`` and ``score``: the chance, from 0 to 1, that its whole text is toxic.

    A null text scores like an empty one. Repeated rows are scored one by one, and other columns are
    ignored.
    """

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(model.score(chunk))], ["doc_id", "score"]
                )

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")
