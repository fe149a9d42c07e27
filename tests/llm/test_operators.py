"""Every operator against a plain computation, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from taskstream.llm import queries, repeated_passages
from taskstream.llm.fm_index import FMIndex
from taskstream.llm.language import identify_language, language_dictionaries
from taskstream.llm.line_frequency import quality_rules
from taskstream.llm.line_windows import drop_repeated_windows
from taskstream.llm.mixing import learn_topics, mix_sources, profile_documents, weigh
from taskstream.llm.near_duplicates import near_duplicate_groups, sharing_rare_shingles
from taskstream.llm.nearest import top_k
from taskstream.llm.packing import pack_documents
from taskstream.llm.repeated_passages import drop_repeated_passages
from taskstream.llm.text import LOWER, chunks
from taskstream.llm.tokens import piece_counter, piece_tokenizer, word_tokenizer
from taskstream.llm.toxicity import learn_toxicity, score_toxicity
from taskstream.llm.warc import read_archives, write_archives
from taskstream.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, id string, key long, chance double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
STEMS = {"en": ["the", "and", "tion", "ing"], "de": ["der", "ung", "sch", "keit"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.choice(["en", "de"]), rng.randint(30, 120)) for _ in range(60)]
    near = [" ".join(w if i % 40 else "changed" for i, w in enumerate(t.split())) for t in base[:15]]
    odd = [None, "", "   \n\t ", "one", "ONE", "two words", "é ü x", "word " * 3000, "\n".join(["same line"] * 9)]
    lines = ["first line here\nsecond line here\nthird line here\n" + t for t in base[20:26]]
    return odd + base + base[:4] + near + lines + [base[30] + " " + base[31]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "x", i, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, words):
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, words=words).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_repeated_passages_match_a_count_of_all_windows(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for doc_id, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(35)}
        expected[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert found == expected
    assert any(removed for _, removed, _ in found.values())


def test_a_line_in_every_document_fills_no_index(spark, monkeypatch):
    rng = random.Random(9)
    line = prose(rng, "en", 30)
    texts = [f"{prose(rng, 'en', 40)} {line} {prose(rng, 'de', 40)}" for _ in range(400)]
    texts += [t[len(t) // 4 :] for t in texts[:40]]

    def small_index(words, bounds, length):
        assert len(words) < 5000
        return FMIndex(words, bounds, length)

    monkeypatch.setattr(repeated_passages, "FMIndex", small_index)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 2000)
    rows = [(i, t, "en", None, "", 0, 0.0) for i, t in enumerate(texts)]
    test_repeated_passages_match_a_count_of_all_windows(spark.createDataFrame(rows, SCHEMA), texts)


def test_quality_statistics_and_frequent_lines(spark, docs, texts):
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        text, r = text or "", found[i]
        words = WORD.findall(text)
        runs = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        again = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(runs) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    rng = random.Random(1)
    notice = " ".join(f"notice{i}" for i in range(30))
    rows = [(i, f"{notice.upper() if i % 2 else notice}\n{prose(rng, 'en', 25)}", "en", "h" if i < 6 else "other", "", 0, 0.0) for i in range(8)]
    kept = {r.doc_id: (r.kept, r.words_left) for r in quality_rules(spark.createDataFrame(rows, SCHEMA), min_documents=3).collect()}
    assert kept == {i: (False, 25) if i < 6 else (True, 55) for i in range(8)}


def test_line_windows_keep_the_first_occurrence(spark):
    rows = {
        1: "a\nb\nc\nd",
        2: "x\nA \nb\n\nc\nd\ny",  # a blank line between covered lines goes too
        3: "a\nb\nz",
        4: "p\nq\nr\np\nq\nr",
        5: None,
        6: "",
        7: "a\nb",
    }
    docs = spark.createDataFrame([(i, t, None, None, "", 0, 0.0) for i, t in rows.items()], SCHEMA)
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_windows(docs).collect()}
    assert found == {**{i: (rows[i], 0) for i in (1, 3, 5, 6, 7)}, 2: ("x\ny", 5), 4: ("p\nq\nr", 3)}


def test_packing_holds_every_token_once(docs, texts):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(word_tokenizer())
    pieces = pack_documents(docs, word_tokenizer(), size=256, open_windows=4).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc.setdefault(p.doc_id, []).append(p)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(bytes(p.ids) for p in by_doc[i]) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in by_doc[i]} == {len(ids)}
        assert [p.start for p in by_doc[i]] == list(np.cumsum([0, *(p.length for p in by_doc[i][:-1])]))
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in by_sequence.values())


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (400, 6)).tolist() + [[1] * 6] * 150  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [1.0]), (905, [float("inf")] * 6)]
    data = spark.createDataFrame(rows + bad, "vec_id long, v array<double>").repartition(4)
    found = top_k(data, data.where("vec_id % 50 = 0"), 5, "vec_id", "v").collect()
    expected = set()
    for q in range(0, 550, 50):
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "\r\n\r\nWARC/1.1\r\n\r\n" * 99, 9: long}
    rows = [(i, "http://x.example/a b\r\nc" if i % 2 else None, h) for i, h in pages.items()]
    folder = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    found = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        data, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if i in (1, 2) else ("response", None))
        assert r.payload == (None if i in (1, 2) else data)


def test_languages(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, prose(rng, "en" if i % 2 else "de", 40), "en" if i % 2 else "de", None, "", 0, 0.0) for i in range(80)]
    learnt = language_dictionaries(spark.createDataFrame(rows, SCHEMA))
    new = [(i, prose(rng, "en" if i % 2 else "de", 40), None, None, "", 0, 0.0) for i in range(40)] + [(98, None, None, None, "", 0, 0.0), (99, "12 !?", None, None, "", 0, 0.0)]
    found = {r.doc_id: r.lang_pred for r in identify_language(spark.createDataFrame(new, SCHEMA), learnt).collect()}
    assert found == {**{i: "en" if i % 2 else "de" for i in range(40)}, 98: "und", 99: "und"}
    assert language_dictionaries(empty) == {}
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}


def test_every_sampled_document_teaches_its_language(spark):
    names = ["".join("abcdefghij"[int(d)] for d in f"{i:03}") for i in range(290)]
    rows = [(i, f"{name} " * (5 if i % 9 == 0 else 300), "en", None, "", 0, 0.0) for i, name in enumerate(names)]
    learnt = language_dictionaries(spark.createDataFrame(rows, SCHEMA))["en"]
    assert 30_000 < len(learnt) <= 32 << 10
    assert set(learnt.decode().split()) >= set(names)


def test_toxicity_learns_invented_insults(spark, empty):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        insult = f"grumbl{rng.choice(['er', 'ig', 'ok'])}"  # made up for the test
        words = prose(rng, "en", 60).split() + [insult] * (i % 5 == 0)
        rng.shuffle(words)
        rows.append((i, " ".join(words), None, None, "", 0, 0.0))
        labels.append((i, int(i % 5 == 0)))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, labels.where("doc_id % 4 <> 0"))).collect()}
    assert all((s >= 0.5) == (i % 5 == 0) for i, s in scores.items())
    untaught = learn_toxicity(docs, labels.where("toxic = 0"))
    assert max(r.score for r in score_toxicity(docs, untaught).collect()) < 0.5


def test_mixing_reaches_the_target_shares(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, "en" if i % 4 else "de", 50), "en" if i % 4 else "de", "big" if i % 3 else None, "", 0, 0.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    shares = {"lang": {"en": 0.5, "de": 0.5}, "source": {"big": 0.5}}
    found = mix_sources(docs, piece_tokenizer(), shares).collect()
    assert len(found) > 500 and len({r.doc_id for r in found}) == len(found)
    (chunk,) = chunks(pa.array([r.text for r in found]), 1 << 30)
    tokens = piece_counter(piece_tokenizer()).count(chunk, chunk.word_hashes(LOWER))
    for margin, value in (("lang", "en"), ("source", "big")):
        share = sum(n for r, n in zip(found, tokens) if r[margin] == value) / sum(tokens)
        assert abs(share - 0.5) < 0.07
    assert {r.doc_id for r in mix_sources(docs.repartition(7), piece_tokenizer(), shares).collect()} == {r.doc_id for r in found}


def test_mixing_lowers_the_largest_source_and_leaves_none_out(spark):
    rng = random.Random(8)
    sources = ["news"] * 8 + [f"site{i}" for i in range(12)]
    rows = [(i, prose(rng, "en", 50), ["en", "en", "it", None][i % 4], sources[i // 4 % 20], "", 0, 0.0) for i in range(4000)]
    found = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    count = Counter(r.source for r in found)
    assert len(found) > 0.5 * len(rows)
    assert set(count) == set(sources) and {r.lang for r in found} == {"en", "it", None}
    assert count["news"] / len(found) < 0.33  # from 0.4


def test_a_rare_topic_gets_its_own_cluster(spark):
    rng = random.Random(10)
    rare = set(range(500, 20000, 4000))
    common = [["bread", "oven", "yeast", "salt"], ["goal", "match", "coach", "pitch"], ["court", "judge", "law", "trial"]]
    texts = [" ".join(rng.choices(["tide", "reef", "keel", "mast"] if i in rare else common[i % 3], k=30)) for i in range(20000)]
    docs = spark.createDataFrame([(i, "a", "en", t) for i, t in enumerate(texts)], "id long, source string, lang string, text string")
    profiled = profile_documents(docs, piece_tokenizer())
    topic = {r.id: r.topic for r in weigh(profiled, learn_topics(profiled)).collect()}
    assert {topic[i] for i in rare}.isdisjoint(topic[i] for i in topic if i not in rare)


def test_operators_take_empty_tables(spark, empty):
    vectors = spark.createDataFrame([], "vec_id long, v array<double>")
    folder = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    results = [
        near_duplicate_groups(empty),
        drop_repeated_passages(empty),
        quality_rules(empty),
        drop_repeated_windows(empty),
        pack_documents(empty, word_tokenizer()),
        top_k(vectors, vectors, 5, "vec_id", "v"),
        mix_sources(empty, piece_tokenizer(), {}),
        read_archives(spark, folder),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_runs_each_stage(spark, small_dir):
    docs = queries.documents(spark, small_dir)
    columns, before = docs.columns, docs.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, small_dir), spark, "stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.packed(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_rare_shingles_lose_no_link_between_groups(spark):
    pick = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(60):  # near copies around the limit, of several lengths
        words = [w if pick.random() > 0.07 else f"x{pick.randrange(40)}" for w in base[: pick.randrange(48, 61)]]
        texts[i] = " ".join(words)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    linked = {
        (a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    # Even ids are one component, odd ids are apart from it and from each other.
    member = spark.createDataFrame([(i, i if i % 2 else 0, bool(i % 2)) for i in texts], "doc_id long, component long, outside boolean")
    found = sharing_rare_shingles(member, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2, 80)
    apart = {(a, b) for a, b in linked if a % 2 or b % 2}
    assert apart and apart <= {(r.a, r.b) for r in found.collect()}
