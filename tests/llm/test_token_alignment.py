"""Groups and links between two tokenizers' tokens, against a walk over every document's tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from taskstream.llm import queries, token_alignment
from taskstream.llm.token_alignment import TokenizerFiles, TokenizerPair, align_tokens, count_links, words_of

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(TokenizerFiles.read())


def placed(ids, table):
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def aligned(text, pair):
    """The document's groups as text, and its linked ids."""
    data = f" {text or ''}".encode()
    a = placed(pair.a.encode(data.decode(), add_special_tokens=False).ids, pair.a_bytes)
    b = placed(pair.b.encode(text or ""), pair.b_bytes)
    if not text or any(b"".join(t[i] for i, *_ in x) != data for x, t in ((a, pair.a_bytes), (b, pair.b_bytes))):
        return 0, 0, [], []
    groups, left = [], (a[::-1], b[::-1])
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        sides = []
        for side in left:
            sides.append([])
            while side and side[-1][1] < cut:
                sides[-1].append(str(side.pop()[0]))
        groups.append("|".join(map(",".join, sides)))
    at, links = 0, []
    for i, start, end in a:
        while b[at][2] <= start:
            at += 1
        links += [(i, j) for j, s, _ in b[at : at + end - start] if s < end]
    return len(a), len(b), groups, links


def expected(texts, pair):
    found = [aligned(t, pair) for t in texts]
    count = Counter(x for *_, links in found for x in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (n_a, n_b, len(g), len(x), sum(count[i] == best[i[0]] for i in x), sum(count[i] for i in x), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for n_a, n_b, g, x in found
    ]


def test_words_have_the_tokens_that_they_have_in_the_text(pair):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", " a", "foo", "é", " é", " ", "　", "日本", "🙂", "'s", "12", "...", "<|endoftext|>", "</s>", "ﬁ", "x\x00", "\r\n", " ", " "]
    for _ in range(3000):
        text = " " + "".join(rng.choices(parts, k=rng.randint(1, 10)))
        data = text.encode()
        begins = words_of(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist()
        words = [data[a:b].decode() for a, b in zip(begins, begins[1:])]
        assert pair.a.encode(text, add_special_tokens=False).ids == [i for w in words for i in pair.a.encode(w, add_special_tokens=False).ids]
        assert pair.b.encode(text[1:]) == [i for w in words for i in pair.b.encode(w[1:])]


def test_odd_rows_and_blocks(spark, pair, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 50)
    texts = [None, "", " ", "a", "two words", "two words", "▁ is a piece's mark", "naïve café 日本 🙂\n\n  x", "</s><|endoftext|>", "word " * 9000, "unbelievable" * 500]
    rows = [(None if i == 3 else i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long, groups string").repartition(3)
    found = count_links(align_tokens(docs, TokenizerFiles.read())).collect()
    wanted = {None if i == 3 else i: x for i, x in enumerate(expected(texts, pair))}
    assert {r.doc_id: tuple(r[c] for c in COLUMNS[:-1]) for r in found} == {i: x[:-1] for i, x in wanted.items()}
    assert {r.doc_id: hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in found} == {i: x[-1] for i, x in wanted.items()}
    assert count_links(align_tokens(docs.limit(0), TokenizerFiles.read())).count() == 0


def test_the_query_over_a_folder(spark, pair, odd_dir):
    docs = [(r.doc_id, r.text) for r in queries.documents(spark, odd_dir).collect()]
    found = Counter((r.doc_id, *(r[c] for c in COLUMNS)) for r in queries.aligned_tokens(spark, odd_dir).collect())
    assert found == Counter((i, *x) for (i, _), x in zip(docs, expected([t for _, t in docs], pair)))
