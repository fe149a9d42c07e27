"""Language identification by compression: the language whose sample text helps most wins."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.sampling import per_class, place

DICTIONARY_BYTES = 32 << 10
SNIPPETS = 300
SNIPPET_CHARS = 300
ROOM_CHARS = 400  # a snippet is cut from a longer piece, as some characters of Spark's are no letters here
LEVEL = 6
PIECE_BYTES = 2048
MIN_MARGIN = 0.02

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The text in lower case with a single space for everything between letters; empty if it has none.

    Numbers such as fractions and numerals don't make a text, but stay where there are letters.
    """
    text = text or ""
    return NOT_LETTERS.sub(" ", text.lower()).strip() if any(map(str.isalpha, text)) else ""


def fitted(texts: list[bytes], size: int) -> list[bytes]:
    """The beginnings of all snippets, of equal length where cut, that take at most ``size`` bytes with a space between."""
    room, longest = size + 1, 0
    for i, length in enumerate(sorted(map(len, texts))):
        longest = room // (len(texts) - i) - 1
        if length > longest:
            break
        room -= length + 1
        longest = length
    return [t[:longest].decode(errors="ignore").encode() for t in texts]


def language_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary of at most 32 KB for each language of ``docs``.

    It consists of snippets of about 300 documents per language, chosen by a hash of the id, so what
    reaches the driver is bounded by the number of languages. A snippet begins anywhere in the letters
    of its whole text, at a place that the hash picks too. All of them get room: the snippets are as
    long as fits, up to 300 letters. Rows without a language, and languages without
    a letter in their sample, teach nothing.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample, _ = per_class(docs, "id", "lang", SNIPPETS)
    found: dict[str, list[str]] = {}
    text = F.trim(F.regexp_replace("text", r"[^\p{L}\p{M}]+", " "))
    begin = (place("id", 1) * F.greatest(F.length("letters") - ROOM_CHARS + 1, F.lit(1))).cast("int") + 1
    sample = sample.select("lang", "id", text.alias("letters")).select("lang", "id", F.substr("letters", begin, F.lit(ROOM_CHARS)).alias("text"))
    for row in sorted(sample.collect()):
        if text := letters(row.text)[:SNIPPET_CHARS]:
            found.setdefault(row.lang, []).append(text.encode())
    return {lang: b" ".join(fitted(texts, DICTIONARY_BYTES)) for lang, texts in sorted(found.items())}


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the language whose dictionary compresses its letters best.

    The whole text counts, compressed in pieces of 2 KB so that a long text keeps relying on the
    dictionary instead of on itself. Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: trust in
    the winner over the runner-up, one bit for each byte saved) and ``rejected``: the runner-up is
    within 2 %, so a caller who needs certainty should leave the document out.

    Texts that are null or have no letter get ``und``, score 0 and ``rejected``; so does every text
    if there is no dictionary. Between equal sizes the language first in the alphabet wins. Repeated
    rows are answered one by one; other columns are ignored.
    """
    names = sorted(dictionaries)

    def answer(text: str | None, compressors: list) -> tuple[str, float, bool]:
        data = letters(text).encode()
        if not data or not compressors:
            return "und", 0.0, True
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
        best = int(np.argmin(sizes))
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        saved = second - sizes[best]
        return names[best], 1 / (1 + 2.0 ** -min(saved, 1000)), saved < MIN_MARGIN * second

    def run(batches):
        compressors = [compressor(dictionaries[n]) for n in names]
        for batch in batches:
            answers = [answer(text.as_py(), compressors) for text in batch.column("text")]
            columns = list(zip(*answers, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
