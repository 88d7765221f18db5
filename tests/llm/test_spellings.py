"""Spelling variants against all pairs of words that the test makes up."""

import random
import re
from collections import Counter

import pytest

from touchline.llm import spellings
from touchline.llm.spellings import letter_runs, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    forms, others = {}, {}
    for w in n:
        others[w] = [v for v in n if near(w, v)]
        best = min(others[w], key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 2 * n[w] else None
    roots = {}
    for w in n:
        roots[w] = w
        while forms[roots[w]]:
            roots[w] = forms[roots[w]]
    return {w: (forms[w], roots[w], n[w], len(others[w]), n.get(forms[w])) for w in n}


@pytest.mark.parametrize("part", [20_000, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART", part)
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉéßxyz", k=rng.randint(4, 9))) for _ in range(60)]
    words += [w[:i] + rng.choice(["", "a", "é"]) + w[i + rng.randint(0, 1) :] for w in words * 4 for i in [rng.randrange(len(w))]]
    words += ["x" * 40_000, "x" * 39_999 + "y", "x" * 39_999, "Spelling", "speling", "spellling", "spelxing", "aaaaab", "baaaaa", "aaaaa"]
    chain = ["chainz"] + ["chainzb"] * 3 + ["chainzbc"] * 7
    texts = [None, "", "1 2 3", "tiny"] + [" ".join(rng.choices(words, weights=[3 ** (i % 6) for i in range(len(words))], k=300)) + ". " + "-".join(words + chain) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    want = expected(texts)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(letter_runs(docs)).collect()}
    assert got == want
    assert sum(f is not None for f, *_ in want.values()) > 50 and any(f != r for f, r, *_ in want.values() if f)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling_variants(letter_runs(docs)).collect() == []
