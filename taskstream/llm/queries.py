"""The operators of this package applied to the tables of a folder: ``query(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taskstream.llm.language import identify_language, language_dictionaries
from taskstream.llm.line_frequency import quality_rules
from taskstream.llm.line_windows import drop_repeated_windows
from taskstream.llm.merkle import fold, merkle_proofs, record_hash
from taskstream.llm.mixing import mix_sources
from taskstream.llm.near_duplicates import near_duplicate_groups
from taskstream.llm.nearest import top_k
from taskstream.llm.packing import pack_documents
from taskstream.llm.repeated_passages import drop_repeated_passages
from taskstream.llm.secret_scan import BASE_RULES, find_secrets
from taskstream.llm.token_alignment import TokenizerFiles, align_tokens, count_links
from taskstream.llm.tokens import piece_tokenizer, word_tokenizer
from taskstream.llm.toxicity import learn_toxicity, score_toxicity
from taskstream.llm.warc import read_archives, write_archives
from taskstream.plans.inputs import table
from taskstream.workspace import ensure_importable_on_workers, new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_importable_on_workers(spark)
    return table(spark, tables_dir, "documents")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, to train on one of each."""
    return near_duplicate_groups(documents(spark, tables_dir), words=2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: where each piece lies, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, tables_dir), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remainder(divisor: int):
    """The remainder of each document's checksum, which keeps held-out documents apart from the others."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels; the rest is held out."""
    docs, labels = documents(spark, tables_dir), table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(remainder(5) != 0)))
    return scores.select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them; the rest is held out."""
    docs = documents(spark, tables_dir)
    found = identify_language(docs, language_dictionaries(docs.where(remainder(4) != 2)))
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules of its host."""
    return quality_rules(documents(spark, tables_dir)).drop("text", "repeat_words_left")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less the three-line passages that another place holds first."""
    return drop_repeated_windows(documents(spark, tables_dir)).select("doc_id", "text", "lines_removed")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a compressed web archive and read back, equal pages stored once."""
    ensure_importable_on_workers(spark)
    folder = new_run_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one, compared in steps of 1/256."""
    ensure_importable_on_workers(spark)
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table(spark, tables_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("steps"))
    found = top_k(rows, rows.where("vec_id % 50 = 0"), 5, "vec_id", "steps")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the documents in which large sources, languages and topics count for less."""
    return mix_sources(documents(spark, tables_dir), piece_tokenizer()).select(
        "doc_id", "source", "lang", "text", "sampling_weight"
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size and checksum once every passage of 35 words that repeats is gone."""
    found = drop_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def digest(text) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens: counts of the common kinds, a checksum, and all places."""
    found = find_secrets(documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    kinds = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        digest(listed(of(*kinds))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how common its links between their ids are in all documents."""
    aligned = align_tokens(documents(spark, tables_dir), TokenizerFiles.read())
    checksum = F.when(F.col("n_a") > 0, digest("groups")).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", checksum).drop("groups"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof of membership in the dataset, and whether it holds.

    Where 7 divides the id's checksum, the size presented for verification is off by one, to show
    that such a record is found out.
    """
    presented = F.when(remainder(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = documents(spark, tables_dir).select(
        "doc_id",
        "lang",
        record_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        record_hash("doc_id", "source", "lang", presented, "text").alias("presented"),
    )
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s.before, s.after)), "")
    found = merkle_proofs(rows).withColumn("folded_root", fold("presented", "proof"))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
