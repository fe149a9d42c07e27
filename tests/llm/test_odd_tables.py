"""Repeated ids, repeated rows, missing ids and columns named like those that operators use themselves."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from taskstream.llm import tokens
from taskstream.llm.language import identify_language, language_dictionaries, letters
from taskstream.llm.line_frequency import quality_rules
from taskstream.llm.line_windows import drop_repeated_windows
from taskstream.llm.mixing import mix_sources
from taskstream.llm.near_duplicates import near_duplicate_groups
from taskstream.llm.repeated_passages import drop_repeated_passages
from taskstream.llm.text import LOWER, chunks
from taskstream.llm.tokens import piece_tokenizer, word_tokenizer
from taskstream.llm.warc import read_archives, write_archives
from taskstream.workspace import new_run_dir

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def words(seed, n):
    return " ".join(f"w{random.Random(f'{seed} {i}').randrange(10**6)}" for i in range(n))


def table(spark, texts):
    rows = [(i, t, "a", "en", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_copies_of_each_text_under_one_id(spark):
    first, second = words("first", 60), words("second", 60)
    docs = table(spark, [(7, first), (7, second), (7, second), (8, first + " more"), (9, second + " more"), (None, first)])
    found = Counter(tuple(r) for r in near_duplicate_groups(docs, words=2).collect())
    assert found == {(7, 59, 7, True): 3, (8, 60, 7, False): 1, (9, 60, 7, False): 1}
    apart = table(spark, [(7, first), (7, second), (5, second + " more")])
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(apart, words=2).collect()} == {(7, 7), (7, 5), (5, 5)}


def test_passages_of_each_text_under_one_id(spark):
    shared = words("shared", 40)
    texts = [(1, words("a", 50) + " " + shared), (1, words("b", 9)), (1, shared + " " + words("c", 200)), (2, words("d", 80)), (3, words("e", 50)), (3, words("e", 50))]
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in drop_repeated_passages(table(spark, texts)).collect())
    assert found == {(1, 90, 40): 1, (1, 9, 0): 1, (1, 240, 40): 1, (2, 80, 0): 1, (3, 50, 50): 2}


def test_pages_with_one_id_keep_their_own_payloads(spark):
    long, other = "<p>é</p>" * 200, "<p>x</p>" * 200
    pages = [(1, "u", long), (1, "u", other), (1, "u", "short"), (2, "u", long), (2, "u", long), (None, "u", long)]
    folder = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    found = Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, folder).collect())
    a, b, c = (hashlib.sha1(x.encode()).hexdigest() for x in (long, other, "short"))
    assert found == {(1, a, "revisit", 2): 1, (1, b, "response", None): 1, (1, c, "response", None): 1, (2, a, "response", None): 2, (None, a, "response", None): 1}


def test_frequent_lines_count_by_host_share(spark):
    notice = words("notice", 30)

    def verdicts(times):
        texts = [(i, f"{notice}\n{words(i, 25)}" if i % 4 == 0 else words(i, 40)) for i in range(40 * times)]
        return {r.doc_id: (r.kept, r.words_left) for r in quality_rules(table(spark, texts + texts[:1])).collect()}

    small, large = verdicts(1), verdicts(5)
    assert small == {i: (False, 25) if i % 4 == 0 else (True, 40) for i in range(40)}
    assert small == {i: v for i, v in large.items() if i < 40}


def test_quality_is_judged_without_frequent_lines(spark):
    notice, phrase = words("notice", 30), words("again", 8)
    own = {i: f"\n{words(i, 30)}\n\n{notice.upper()}\n{words(-i, 5)}" for i in range(10)}
    own[10] = f"{notice}\n{phrase} {phrase} {words(10, 25)}"  # repeats itself once the notice is gone
    found = {r.doc_id: r for r in quality_rules(table(spark, list(own.items()))).collect()}
    assert {i: r.text for i, r in found.items()} == {
        **{i: f"\n{words(i, 30)}\n\n{words(-i, 5)}" for i in range(10)}, 10: f"{phrase} {phrase} {words(10, 25)}"
    }
    assert {i: (r.words_left, r.base_failed, r.kept) for i, r in found.items()} == {**{i: (35, False, True) for i in range(10)}, 10: (41, False, False)}


def test_columns_may_have_any_name(spark):
    text = "a\nb\nc\nd"
    clash = ["_lines", "_covered", "lines", "covered", "row", "span_id", "id", "chosen", "weight", "_weight", "_chosen_id", "a.b"]
    docs = spark.createDataFrame([(i, text, "s", "en", *clash) for i in (1, 2)], ["doc_id", "text", "source", "lang", *(f"c{i}" for i in range(len(clash)))])
    docs = docs.toDF("doc_id", "text", "source", "lang", *clash)
    found = drop_repeated_windows(docs).collect()
    assert {(r.doc_id, r.text, r["_lines"], r["a.b"]) for r in found} == {(1, text, "_lines", "a.b"), (2, "", "_lines", "a.b")}
    mixed = mix_sources(docs, piece_tokenizer())
    assert mixed.columns == [*docs.columns, "sampling_weight"] and mixed.count() == 2


def test_numerals_alone_have_no_language(spark):
    docs = table(spark, [(i, t) for i, t in enumerate(["½ ¼", "Ⅷ ²", "① ②", "", None, "12 !", "x²"])])
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, {"en": b"some words", "de": b"ein paar"}).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == set(range(6)) and letters("x²") == "x²"


def test_letters_anywhere_in_a_text_teach_its_language(spark):
    late = [(i, "12 34 " * 5000 + words(i, 3) + " späte buchstaben") for i in range(5)]
    assert "buchstaben" in language_dictionaries(table(spark, late))["en"].decode()
    halves = language_dictionaries(table(spark, [(i, "früh " * 400 + "spät " * 400) for i in range(40)]))["en"].decode()
    assert "früh" in halves and "spät" in halves


def test_token_counts_equal_the_encoded_words(monkeypatch):
    counter = tokens.PieceCounter(piece_tokenizer())
    texts = [None, "", "one", words("t", 500), " é\n\nü ", "ONE one", "  ", words("u", 300)]
    expected = [sum(len(counter.processor.encode(w)) for w in (t or "").lower().split()) for t in texts]
    for known in (1000, 400):  # with room for all words, and with too little
        monkeypatch.setattr(tokens, "KNOWN_WORDS", known)
        for size in (1 << 20, 100):
            found = [counter.count(c, c.word_hashes(LOWER)).tolist() for c in chunks(pa.array(texts), size)]
            assert sum(found, []) == expected and expected[2] > 0


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    definition = word_tokenizer()
    encoder = tokens.WordEncoder(definition)
    encoder.encode(pa.array(["word", "word, word. word; (word) word's"]))
    assert set(encoder.slots) == {"word", ",", ".", ";", "(word", ")", "'s"}
    # Made up: marks, contractions, accents that join the letter before them, special tokens and parts of them.
    parts = ["don", "'t", "'", "s", "LL", ".", ",,", "-", "_", "#", "é", "h\u0331", "=\u0338", "\u0301", "—", "½", "7", " ", "\n", "\u00a0", "<|endoftext|>", "<|", "|>", "\\", "]", "^", "中", "İ"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokens.encoded(pa.array(texts), definition)] == expected
    # Another way to prepare texts leaves words whole.
    assert tokens.cuts_after_letters(definition.replace('"type":"NFC"', '"type":"NFD"', 1)) is None


@pytest.fixture(scope="module")
def line_rows():
    rng = random.Random(11)
    lines = ["alpha", " Alpha", "beta", "gamma ", "", "\t", "delta", "eps", "zeta"]
    return {i: "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for i in range(120)}


def test_line_windows_match_a_plain_search(spark, line_rows):
    seen, expected = {}, {}
    for i, text in sorted(line_rows.items()):
        lines = text.split("\n")
        filled = [(at, re.sub("^ +| +$", "", x.replace("\t", " ")).lower()) for at, x in enumerate(lines)]
        filled = [(at, x) for at, x in filled if x]
        gone = set()
        for window in zip(filled, filled[1:], filled[2:]):
            key = tuple(x for _, x in window)
            if seen.setdefault(key, (i, window[0][0])) != (i, window[0][0]):
                gone |= set(range(window[0][0], window[2][0] + 1))
        expected[i] = "\n".join(x for at, x in enumerate(lines) if at not in gone), len(gone)
    found = drop_repeated_windows(table(spark, list(line_rows.items()))).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == expected


def test_documents_without_an_id_stay_in_every_stage(spark, small_dir):
    docs = table(spark, [(None, words(i, 40)) for i in range(20)])
    for name, function in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(function(spark, docs, small_dir), spark, "stage")
        assert docs.count() >= 20 or name == "packing"
    assert docs.agg({"length": "sum"}).first()[0] > 20 * 40


def test_known_words_take_little_memory():
    encoder = tokens.WordEncoder(word_tokenizer())
    encoder.encode(pa.array(["word"]))
    texts = pa.array([" ".join(f"{i:x}" for i in range(first, first + 1000)) for first in range(1 << 20, (1 << 20) + 50_000, 1000)])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert len(encoder.slots) > 50_000 and held < 100 * 50_000


def test_words_that_share_a_hash_get_their_own_ids(monkeypatch):
    monkeypatch.setattr(tokens, "text_hashes", lambda texts: np.zeros(len(texts), np.uint64))
    encoder = tokens.WordEncoder(word_tokenizer())
    texts = ["one two three", "two four one", None, "four five"]
    expected = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):
        found = [encoder.encode(pa.array([t], pa.string()))[0].tolist() for t in texts]
        assert found == expected
