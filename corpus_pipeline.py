"""From raw documents to packed training sequences, stage by stage.

Every stage is ``stage(spark, docs, tables_dir)``. ``run`` writes the result of each as a table
under the session's checkpoint folder and reads it back for the next, so a lost executor costs a
part of one stage only.

Documents are told apart by ``doc_id``. Those without one stay in every stage, as nothing found about
them could be traced back to them. Rows that share an id go together when one of them is toxic or a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from taskstream.llm.line_windows import drop_repeated_windows
from taskstream.llm.mixing import mix_sources
from taskstream.llm.near_duplicates import near_duplicate_groups
from taskstream.llm.packing import pack_documents
from taskstream.llm.tokens import piece_tokenizer, word_tokenizer
from taskstream.llm.toxicity import learn_toxicity, score_toxicity
from taskstream.plans.inputs import table
from taskstream.workspace import ensure_importable_on_workers, stage


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier doesn't take for toxic."""
    ensure_importable_on_workers(spark)
    model = learn_toxicity(docs, table(spark, tables_dir, "labels"))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents less passages that stand elsewhere first; those with nothing left go."""
    found = drop_repeated_windows(docs)
    found = found.where("lines_removed = 0 or trim(text) <> ''")
    size = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its word pairs."""
    copies = near_duplicate_groups(docs, words=2).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics count for less."""
    return mix_sources(docs, piece_tokenizer()).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 4,096 ids, one row per piece of a document."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
