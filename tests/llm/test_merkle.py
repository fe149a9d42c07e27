"""Proofs of membership, against a tree that plain Python builds over all records."""

import zlib
from hashlib import sha256

import pytest

from taskstream.llm import merkle, queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    size = None if row["n_chars"] is None else row["n_chars"] + more
    values = (row["doc_id"], row["source"], row["lang"], size, row["text"])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def path(tree, place):
    for nodes in tree[:-1]:
        sibling = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
        yield ("", sibling) if place % 2 == 0 else (sibling, "")
        place >>= 1


def proofs(rows):
    """Per row, in the order of the trees: the row, its subroot, the root and its proof."""
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    by_lang = [sorted((r for r in rows if r["lang"] == x), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for x in langs]
    trees = [levels([leaf(r) for r in own]) for own in by_lang]
    top = levels([t[-1][0] for t in trees])
    for i, (own, tree) in enumerate(zip(by_lang, trees)):
        for j, row in enumerate(own):
            yield row, tree[-1][0], top[-1][0], [*path(tree, j), *path(top, i)]


@pytest.mark.parametrize("bits, block", [(14, 12), (3, 2)])
def test_proofs_over_odd_rows(spark, monkeypatch, bits, block):
    monkeypatch.setattr(merkle, "PARTITION_BITS", bits)
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block)
    languages = ["en"] * 37 + ["de"] * 8 + [None] * 5 + ["", "é", "fr", "fr"]
    rows = [{"doc_id": i * 7 % 53, "text": None if i % 9 == 0 else f"text {i}" * (i % 4), "lang": x, "source": None if i % 5 == 0 else "s", "n_chars": i or None, "root": "x"} for i, x in enumerate(languages)]
    rows += [rows[3], rows[3] | {"text": "another text under the same id"}, rows[4] | {"doc_id": None}]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string").repartition(4)
    found = merkle.merkle_proofs(docs.withColumn("leaf", merkle.record_hash("doc_id", "source", "lang", "n_chars", "text")))
    found = found.withColumn("folded", merkle.fold("leaf", "proof")).collect()
    wanted = sorted((leaf(r), subroot, root, steps) for r, subroot, root, steps in proofs(rows))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == wanted
    assert all(r.folded == r.root for r in found)


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.merkle_proofs(one).collect()] == [(1, None, "ab", "ab", "ab", [])]
    assert merkle.merkle_proofs(one.limit(0)).count() == 0


def test_the_query_finds_altered_records(spark, small_dir):
    rows = [r.asDict() for r in queries.documents(spark, small_dir).collect()]
    found = {r.doc_id: r for r in queries.document_proofs(spark, small_dir).collect()}
    assert len(found) == len(rows)
    for row, subroot, root, steps in proofs(rows):
        node = leaf(row, int(zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0))
        for before, after in steps:
            node = digest(before + node + after)
        siblings = digest("".join(before + after for before, after in steps))
        assert tuple(found[row["doc_id"]]) == (row["doc_id"], leaf(row), subroot, root, siblings, node, node == root)
    assert 0 < sum(r.verified for r in found.values()) < len(rows)
