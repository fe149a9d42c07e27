"""Secrets found by the automaton, against a search with one regular expression per kind.

All credentials here are made up for the test.
"""

import hashlib
import random
import re

import pytest

from taskstream.llm import queries
from taskstream.llm.automaton import Positions, compile_patterns
from taskstream.llm.secret_scan import BASE_RULES, RULES, Rule, Scanner, find_secrets

NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
KINDS = {
    "assign": (re.compile(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain(text):
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f for *_, f in sorted(found)]


def test_an_automaton_agrees_with_the_regular_expressions():
    patterns = ["a(b|cd)*e", "[^a-c]{2,3}x", "(?i:ab)c?", r"\x41\.+", "a{2}|b{1,}c"]
    rng = random.Random(3)
    machine = compile_patterns(Positions(patterns), anywhere=False)
    for _ in range(3000):
        text = "".join(rng.choices("abcdeABx.", k=rng.randint(1, 7)))
        state = 0
        for byte in text.encode():
            state = machine.next[state, machine.kind[byte]]
        assert [machine.found[state] >> i & 1 == 1 for i in range(len(patterns))] == [bool(re.fullmatch(p, text)) for p in patterns], text


@pytest.mark.parametrize("pattern", ["a*", "(a", "a)", "[a"])
def test_patterns_that_cannot_be_used_are_refused(pattern):
    with pytest.raises(ValueError):
        Positions([pattern])


def test_any_mixture_of_markers_and_values():
    scanner, rng = Scanner(BASE_RULES), random.Random(1)
    parts = ["password", "toKen", "secret", "API_key", "passwd", " ", "=", ":", '"', "'", "AKIA", "ABCDEF0123456789", "deadbeef", "0123456789abcdef", "x", "\n", "secre"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [f"{BASE_RULES[i].kind}:{a}:{b}" for a, i, b in scanner.spans(text.encode())] == plain(text)


def test_places_count_characters_and_odd_rows_are_kept(spark):
    long = "é" * 100_000 + ' token = "abcdefgh" ' + "0af" * 20
    texts = [None, "", "clean", long, long, "AKIA" * 9, "password=short"[:14], "token: abcde", "token=token = abcdefgh"]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3), BASE_RULES).collect()
    assert {r.doc_id: [":".join(map(str, s)) for s in r.spans] for r in found} == {i or None: plain(t) for i, t in enumerate(texts)}
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_services_are_told_by_their_markers():
    body = "Ab3" * 15
    examples = {
        "github": f"ghp_{body}",
        "google": f"AIza{body}",
        "slack": f"xoxb-{body}",
        "stripe": f"sk_live_{body}",
        "jwt": f"eyJ{body}.eyJ{body}.{body}",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "url_password": "://me:pass@",
    }
    scanner = Scanner(RULES)
    for kind, text in examples.items():
        assert [(RULES[i].kind, a, b) for a, i, b in scanner.spans(f"see {text} here".encode())] == [(kind, 4, 4 + len(text))]
    assert Scanner((Rule("word", "[a-z]+", 3),)).spans(b"ab abc") == [(3, 0, 6)]


def test_the_query_over_a_folder(spark, odd_dir):
    texts = {r.doc_id: r.text for r in queries.documents(spark, odd_dir).collect()}
    found = queries.document_secrets(spark, odd_dir).collect()
    assert len(found) >= len(texts)
    for r in found:
        spans = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert set(spans) <= set(r.spans.split(",")) if spans else True
