import os
import re

import numpy as np
import pyarrow as pa
import pytest

from laborlake.llm.decontamination import contained_items
from laborlake.llm.fingerprints import add_fingerprints, compare_fingerprints, fingerprint_texts, likeness, term_lexicon
from laborlake.llm.repeated_passages import remove_repeated_passages, repeated_passages
from laborlake.llm.token_lengths import token_length_histogram

from .texts import documents, odd_documents, words


def test_items_match_brute_force(spark):
    items = [words(k, n) for k, n in enumerate((6, 14, 37, 80))] + ["two words", "", None, words(0, 6)]
    texts = []
    for k, item in enumerate(items[:4]):
        w = item.split()
        texts.append(f"{words(50 + k, 3000)} {item.upper().replace(' ', ', ')}. {words(90 + k, 500)}")
        texts.append(words(70 + k, 40) + " " + " ".join(w[: round(len(w) * 0.9)]))
        texts.append(words(80 + k, 40) + " " + " ".join(w[: len(w) // 2]))
    texts += ["Two words!", "two words more", None, ""]

    def shingles(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contained_items(documents(spark, texts), table)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) >= 9
    assert contained_items(odd_documents(spark), table).count() == 0
    assert contained_items(documents(spark, texts), table.limit(0)).count() == 0


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared = words(7, 70)
    texts = [f"{words(20 + k, 200)} {shared} {words(40 + k, 100 + k)}" for k in range(4)] + [words(60, 300), None, "short", "short", "é" * 500]
    table = documents(spark, texts)
    assert {r["doc_id"]: r["owner_doc_ids"] for r in repeated_passages(table).collect()} == {1: [0], 2: [0], 3: [0]}
    rest = {r["doc_id"]: r for r in remove_repeated_passages(table).collect()}
    assert [rest[i]["text"] for i in (0, 4, 5, 6, 7, 8)] == [texts[i] for i in (0, 4, 5, 6, 7, 8)]
    for k in (1, 2, 3):
        assert rest[k]["text"].startswith(words(20 + k, 200)[:1000]) and len(texts[k]) - len(rest[k]["text"]) > 0.5 * len(shared)
        assert rest[k]["node"] == "n"
    assert remove_repeated_passages(odd_documents(spark)).count() == odd_documents(spark).count()
    assert repeated_passages(table.limit(0)).count() == 0


def test_every_passage_is_found_from_end_to_end(spark):
    passages = [words(300 + k, 20 + k % 40) for k in range(80)] + ["same " * 59 + "same", "to and fro " * 19 + "to and fro"]
    first = [f"{words(1000 + k, 30)} {p} {words(2000 + k, 30)}" for k, p in enumerate(passages)]
    # an earlier document has only the middle of some passages
    parts = [" ".join(p.split()[5:-5]) for p in passages[:80:4]]
    later = [f"{words(3000 + k, 25)} é {p} {words(4000 + k, 25)}" for k, p in enumerate(passages)]
    table = documents(spark, parts + first + later)
    begin = len(parts) + len(first)
    want = {(begin + k, len(t[: t.index(p)].encode()), len(p), len(p.split())) for k, (t, p) in enumerate(zip(later, passages))}
    got = {(r["doc_id"], r["start"], r["size"], r["words"]) for r in repeated_passages(table).where(f"doc_id >= {begin}").collect()}
    assert got == want
    rest = {r["doc_id"]: r["text"] for r in remove_repeated_passages(table).collect()}
    assert all(rest[begin + k] == t.replace(p, "") for k, (t, p) in enumerate(zip(later, passages)))


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [words(k, 150 + 10 * k) for k in range(60)]
    table = documents(spark, [*texts, texts[3], None, ""])
    lexicon = term_lexicon(table)
    prints = {r["doc_id"]: r["fingerprint"] for r in add_fingerprints(table, lexicon).collect()}
    assert prints[60] == prints[3] and prints[61] == prints[62]
    edited = fingerprint_texts(pa.array([t[: len(t) * 3 // 4] + words(900 + k, 30) for k, t in enumerate(texts)]), lexicon)
    own = [prints[k] for k in range(60)]
    near, far = compare_fingerprints(own, edited), compare_fingerprints(own, own[1:] + own[:1])
    assert np.mean(near > far) > 0.95 and near.mean() > far.mean() + 0.2
    same = add_fingerprints(odd_documents(spark), lexicon).select(likeness("fingerprint", "fingerprint").alias("same")).collect()
    assert {r["same"] for r in same} == {1.0}


def test_token_totals_match_every_limit(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    table = documents(spark, [words(k, (k * k) % 90) for k in range(60)] + [None, "", "<|endoftext|>", words(3, 3000)])
    rows = token_length_histogram(table, block=16).orderBy("tokens").collect()
    lengths = np.repeat([r["tokens"] for r in rows], [r["documents"] for r in rows])
    assert len(lengths) == 64 and lengths.max() > 3000
    for r in rows:
        assert r["documents_at_least"] == (lengths >= r["tokens"]).sum()
        assert r["tokens_at_least"] == lengths[lengths >= r["tokens"]].sum()
        assert r["truncated_tokens"] == np.minimum(lengths, r["tokens"]).sum()
        assert r["share_up_to"] == pytest.approx((lengths <= r["tokens"]).mean())
    assert token_length_histogram(table.limit(0)).count() == 0
