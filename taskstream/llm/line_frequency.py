"""Quality rules: text statistics, and lines that too many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from taskstream.llm.text import LOWER, SPACE, Chunk, chunks, mix, powers, runs_of_words, within_texts
from taskstream.workspace import stage

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_DOCUMENTS = 5
MAX_DOCUMENT_PERCENT = 5
MIN_LEFT_PERCENT = 50

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Lines count as the same if they differ in case, white space or digits alone.
LINE_FOLD = LOWER.copy()
LINE_FOLD[ord("0") : ord("9") + 1] = ord("0")

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "words_left", "repeat_words_left"]
SCHEMA = f"doc_id long, text string, {' long, '.join(STATISTICS)} long"


def repeated_words(chunk: Chunk) -> np.ndarray:
    """Per text, the words in 8-word windows that occur twice or more in it."""
    runs = runs_of_words(chunk.word_hashes(), REPEAT_WINDOW)
    at = np.flatnonzero(within_texts(chunk, REPEAT_WINDOW))
    keys = mix(runs[at] + chunk.word_text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    steps = np.zeros(len(chunk.word_text) + 1, np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + REPEAT_WINDOW, -1)
    return np.bincount(chunk.word_text[np.cumsum(steps)[:-1] > 0], minlength=len(chunk))


def line_keys(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text, the lines equal to an earlier one, and a key of each line that isn't empty; 0 if it has no word."""
    lines = chunk.lines()
    line_of_word = np.searchsorted(lines.starts, chunk.starts, "right") - 1
    words = np.bincount(line_of_word, minlength=len(lines.starts))
    raw, filled = lines.word_hashes(), words > 0
    begins = np.cumsum(words) - words
    place = np.arange(len(chunk.starts)) - begins[line_of_word]
    weighted = chunk.word_hashes(LINE_FOLD) * powers(int(words.max(initial=0)) + 1)[place]
    keys = np.zeros(len(words), np.uint64)
    keys[filled] = mix(np.add.reduceat(weighted, begins[filled])) if len(weighted) else 0
    bounds = list(zip(lines.word_bounds[:-1], lines.word_bounds[1:], strict=True))
    repeated = [filled[a:b].sum() - len(np.unique(raw[a:b][filled[a:b]])) for a, b in bounds]
    return np.array(repeated, np.int64), [keys[a:b].view(np.int64) for a, b in bounds]


def frequent_lines(docs: DataFrame, min_documents: int, max_document_percent: float) -> DataFrame:
    """Per ``host``, the keys of the lines (``frequent``) that too many of its documents hold."""

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                keys = [np.unique(k[k != 0]) for k in line_keys(chunk)[1]]
                hosts = batch.column("host").slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([hosts, pa.array(keys, pa.list_(pa.int64()))], ["host", "keys"])

    lines = docs.select("host", "text").mapInArrow(run, "host string, keys array<long>").select("host", F.explode("keys").alias("key"))
    hosts = docs.groupBy("host").agg(F.count("*").alias("documents"))
    counts = lines.groupBy("host", "key").count().where(F.col("count") > min_documents).join(hosts, "host")
    frequent = counts.where(100 * F.col("count") > max_document_percent * F.col("documents"))
    return frequent.groupBy("host").agg(F.collect_list("key").alias("frequent"))


def without_frequent_lines(docs: DataFrame) -> DataFrame:
    """Each text less the lines whose keys are in ``frequent``, with statistics of the whole text and of what is left."""

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                repeated_lines, keys = line_keys(chunk)
                frequent, column = (batch.column(c).slice(chunk.first, len(chunk)) for c in ("frequent", "text"))
                texts, shorter = column.to_pylist(), []
                for i, (own, common) in enumerate(zip(keys, frequent, strict=True)):
                    if common.is_valid and (drop := np.isin(own, common.values.to_numpy())).any():
                        dropped = iter(drop)  # empty lines have no key and stay
                        texts[i] = "\n".join(x for x in texts[i].split("\n") if not x or not next(dropped))
                        shorter.append(i)
                in_word = ~SPACE[chunk.data]
                words, again = np.diff(chunk.word_bounds), repeated_words(chunk)
                words_left, again_left = words.copy(), again.copy()
                for left in chunks(pa.array([texts[i] for i in shorter], pa.string())):
                    at = shorter[left.first : left.first + len(left)]
                    words_left[at], again_left[at] = np.diff(left.word_bounds), repeated_words(left)
                numbers = [
                    words,
                    chunk.per_text(in_word & ((chunk.data & 0xC0) != 0x80)),
                    chunk.per_text(SYMBOL[chunk.data]),
                    repeated_lines,
                    again,
                    words_left,
                    again_left,
                ]
                ids = batch.column("doc_id").slice(chunk.first, len(chunk))
                columns = [ids, pa.array(texts, pa.string()), *(pa.array(x, pa.int64()) for x in numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", *STATISTICS])

    return docs.select("doc_id", "text", "frequent").mapInArrow(run, SCHEMA)


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    max_document_percent: float = MAX_DOCUMENT_PERCENT,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Per document, the statistics of its text and whether it is good enough to keep.

    ``base_failed`` marks texts of under 20 words and those that repeat themselves: over 30 % of
    the words lie in 8-word windows that occur twice or more. Then lines that stand in more than
    ``max_document_percent`` percent of a host's documents, and in more than ``min_documents``, are
    removed (case, white space and digits don't tell lines apart). The limit is a share, so a
    larger crawl of the same hosts is judged alike. What is left has to pass the same two rules, and to
    hold ``min_left_percent`` percent of the words. Columns: ``doc_id``, ``text`` without the removed lines,
    the five statistics of the whole text, ``words_left``, ``repeat_words_left``, ``base_failed``, ``kept``.

    A null text is empty and fails. Documents without a host form one host. Each row counts as a
    document, also if it repeats an id or a whole row. Other columns are ignored.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.col(text_col).alias("text"),
    )
    # Read back from a table, so that Spark can split the join where one host has very many documents.
    frequent = stage(frequent_lines(docs, min_documents, max_document_percent), docs.sparkSession, "frequent-lines")

    def fails(words: str, repeated: str) -> Column:
        return (F.col(words) < MIN_WORDS) | (100 * F.col(repeated) > MAX_REPEAT_PERCENT * F.col(words))

    depleted = 100 * F.col("words_left") < min_left_percent * F.col("n_words")
    return (
        without_frequent_lines(docs.join(frequent, "host", "left"))
        .withColumn("base_failed", fails("n_words", "n_repeat_words"))
        .withColumn("kept", ~(F.col("base_failed") | fails("words_left", "repeat_words_left") | depleted))
    )
