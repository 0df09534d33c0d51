import random
import re
from itertools import combinations

from laborlake.llm import near_duplicates as module
from laborlake.llm.components import connected_components
from laborlake.llm.near_duplicates import near_duplicates

from .texts import documents, odd_documents, words


def brute_force(texts, size=4):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_groups_match_brute_force(spark):
    texts = []
    for source in range(12):
        whole = words(source, 120).split()
        for edits in range(12):
            copy = list(whole)
            for k in range(edits):
                copy[(k * 37 + edits * 11) % len(copy)] = f"new{edits}x{k}"
            texts.append(" ".join(copy))
    texts += ["a b", "A  b", "a b c", "", None, texts[5].upper()]
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
    assert got == brute_force(texts)


def test_a_large_group_is_not_paired_off(spark, monkeypatch):
    """Copies of one text with one edit to eight: those with many are near none."""
    pairs = []
    search = module._pairs_by_rare_shingles
    monkeypatch.setattr(module, "_pairs_by_rare_shingles", lambda *args: pairs.append(search(*args)) or pairs[-1])
    whole, counts = words(1, 150).split(), []
    for size in (300, 1200):
        texts = []
        for k in range(size):
            pick, copy = random.Random(k), list(whole)
            for at in pick.sample(range(150), 1 + k % 8):
                copy[at] = words(pick.random(), 1)
            texts.append(" ".join(copy))
        got = {r[0]: tuple(r[1:]) for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
        counts.append(pairs[-1].count())
        if size == 300:
            assert got == brute_force(texts)
    assert counts[1] <= 8 * max(counts[0], size // 8)


def test_odd_rows_keep_one_row_each(spark):
    rows = near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == odd_documents(spark).count()
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert all(r["component_id"] == i and r["kept"] for i, r in by_id.items())
    assert [by_id[i]["n_shingles"] for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_components_of_paths_and_loops(spark):
    path = [(k, k + 1) for k in range(40)]
    links = spark.createDataFrame(path + [(102, 101), (101, 100), (100, 102), (7, 7), (3, 2)], "x long, y long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}
