import random
import re

import numpy as np
from pyspark.sql import functions as F

from laborlake.llm.periodic_runs import Grammar, periodic_runs

from .texts import documents, odd_documents, words


def runs_of(text, least):
    """Every run, by comparing each word with the one a period further."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                length = i - start + q
                if length >= max(least, 2 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    runs = sorted((s, n, q) for (s, n), q in found.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in gone)


def periodic_texts():
    """Made up: random words of tiny vocabularies, and repeated phrases among other words."""
    pick = random.Random(5)
    texts = [" ".join(pick.choices("ab", k=pick.randint(0, 90))) for _ in range(60)]
    texts += [" ".join(pick.choices("abcdef", k=200)) for _ in range(10)]
    for k in range(60):
        phrase = words(k, pick.randint(1, 25))
        tail = " ".join(phrase.split()[: pick.randint(0, 9)])
        texts.append(f" {words(900 + k, pick.randint(0, 30))}\t{' '.join([phrase] * pick.randint(2, 20))}\n\n{tail} {words(90 + k, pick.randint(0, 9))} ")
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return texts + [fibonacci[-1], "same " * 700, "é ü " * 40, None, "", " \n "]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = periodic_texts()
    for least in (12, 5):
        got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(documents(spark, texts), least).collect()}
        want = {k: runs_of(t, least) for k, t in enumerate(texts)}
        assert got == want and sum(len(runs) for runs, _ in want.values()) > 150


def test_agreement_in_the_grammar_matches_direct_comparison():
    draw = np.random.default_rng(3)
    for values in (2, 3, 30):
        line = draw.integers(0, values, 3000).astype(np.uint64)
        line[1000:1900] = line[:900]
        line[2000:2500] = 7
        grammar = Grammar(line)
        a, b = draw.integers(0, 3001, 4000), draw.integers(0, 3001, 4000)
        a[:900], b[:900] = np.arange(900), np.arange(1000, 1900)
        for x, y, n in zip(a, b, grammar.agreement(a, b)):
            size = min(len(line) - x, len(line) - y)
            unlike = np.flatnonzero(line[x : x + size] != line[y : y + size])
            assert n == (size if x == y or not len(unlike) else unlike[0])


def test_odd_and_missing_documents(spark):
    rows = periodic_runs(odd_documents(spark)).select("doc_id", F.size("runs").alias("n"), "collapsed").collect()
    assert len(rows) == odd_documents(spark).count() and {r["n"] for r in rows} == {0}
    assert sorted(r["collapsed"] for r in rows if r["doc_id"] in (0, 1, 2, 3)) == ["", "", "", "one"]
    assert periodic_runs(odd_documents(spark).limit(0)).count() == 0
