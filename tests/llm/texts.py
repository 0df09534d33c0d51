"""Made-up documents for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, key string, score string, row string, start string"


def words(seed, count, letters="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(count))


def documents(spark, texts, langs=None, sources=None):
    """A table with one document per text, ids from 0, and further columns whose
    names the operators use themselves."""
    rows = [
        (i, text, langs[i] if langs else "xx", sources[i] if sources else "s", len(text or ""), "n", "k", "s", "r", "p")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """NULL, empty and blank texts, a very long one, repeated rows and rows
    without an id, all with NULL metadata."""
    long = words(1001, 60_000)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, long), (4, long), (5, words(1002, 80)), (5, words(1002, 80)), (None, "no id here"), (None, None), (6, "日本語 €€ 123")]
    return spark.createDataFrame([(i, t, *[None] * 8) for i, t in rows], SCHEMA)
