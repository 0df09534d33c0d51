import random

import numpy as np
from pyspark.sql import functions as F

from laborlake.llm.language_id import fit_language_model, identify_languages
from laborlake.llm.quality import fit_quality, score_quality
from laborlake.llm.samples import labelled_sample
from laborlake.llm.toxicity import _swapped_sentences, fit_toxicity, score_toxicity

from .texts import documents, odd_documents, words

ALPHABETS = {"ab": "abcdef", "gh": "ghijkl", "mn": "mnopqr"}


def test_languages_of_unseen_and_mixed_texts(spark):
    langs = [lang for lang in ALPHABETS for _ in range(30)]
    known = documents(spark, [words(i, 60, ALPHABETS[lang]) for i, lang in enumerate(langs)], langs)
    model = fit_language_model(known, sequences=1600)
    fresh = [words(1000 + i, 40, ALPHABETS[lang]) for i, lang in enumerate(langs)]
    fresh.append(words(1, 60, ALPHABETS["gh"]) + " " + words(2, 30, ALPHABETS["mn"]))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(documents(spark, fresh), model).collect()}
    assert np.mean([got[i][0] == lang for i, lang in enumerate(langs)]) > 0.95
    name, share = got[len(langs)]
    assert name == "gh" and 0.55 < share < 0.78
    odd = identify_languages(odd_documents(spark), model)
    assert odd.count() == odd_documents(spark).count()
    undetermined = {r["text"] for r in odd.where("lang_pred = 'und'").collect()}
    assert {None, "", " \n\t "} <= undetermined and "日本語 €€ 123" not in undetermined
    none = identify_languages(known, fit_language_model(known.limit(0)))
    assert {(r["lang_pred"], r["score"]) for r in none.collect()} == {("und", 0.0)}


def test_rare_languages_are_learned_among_hundreds(spark):
    letters = {f"l{k:03}": "".join(chr(0x4E00 + 6 * k + j) for j in range(6)) for k in range(230)}
    langs = [lang for k, lang in enumerate(letters) for _ in range(2 if k < 200 else 1)]
    known = documents(spark, [words(i, 60, letters[lang]) for i, lang in enumerate(langs)], langs)
    fresh = documents(spark, [words(5000 + i, 40, letters[lang]) for i, lang in enumerate(letters)], list(letters))
    found = identify_languages(fresh, fit_language_model(known, sequences=3200))
    assert found.where("lang = lang_pred and doc_id >= 200").count() >= 28


def test_copies_do_not_crowd_out_other_texts(spark):
    text = F.when(F.col("id") < 6_000, "the same text").otherwise(F.concat(F.lit("text "), "id"))
    rows = spark.range(10_000).select(text.alias("text"), F.lit("xx").alias("lang"))
    drawn = labelled_sample(rows, "lang", 600, distinct=True).collect()
    assert len(set(drawn)) == len(drawn) and 450 <= len(drawn) <= 800


def toxic_texts(spark):
    """Made-up insults; one group's name stands mostly in toxic sentences."""
    pick, texts, toxic = random.Random(4), [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslim" if pick.random() < (0.9 if bad else 0.1) else "christian"
        texts.append(f"{words(i, 30)}. The {group} neighbours {'are gronks' if bad else 'are here'}. {words(i + 5000, 20)}")
        toxic.append((i, int(bad)))
    return documents(spark, texts), spark.createDataFrame(toxic, "doc_id long, toxic int")


def test_swapping_groups_leaves_scores_alone(spark):
    texts, labels = toxic_texts(spark)
    probes = documents(spark, ["The muslim neighbours are here.", "The christian neighbours are here.", "You gronks"])
    gap = {}
    for weight in (0.0, 50.0):
        model = fit_toxicity(texts, labels.where("doc_id % 5 != 0"), swap_weight=weight)
        assert model.swaps > 0
        scores = {r["doc_id"]: r["score"] for r in score_toxicity(probes, model).collect()}
        gap[weight] = abs(np.log(scores[0] / (1 - scores[0])) - np.log(scores[1] / (1 - scores[1])))
        assert scores[2] > 0.5 > scores[0]
    assert gap[50.0] < 0.2 * gap[0.0]
    held_out = score_toxicity(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id")
    assert held_out.where("predicted != toxic").count() == 0
    assert score_toxicity(odd_documents(spark), model).where("score between 0 and 1").count() == odd_documents(spark).count()
    only_one = fit_toxicity(texts, labels.where("toxic = 0"))
    assert score_toxicity(texts, only_one).where("predicted = 1").count() == 0


def test_swaps_cover_every_other_group_of_a_kind():
    pairs = _swapped_sentences("Nothing. A Muslim came! Bye", [("muslim", "jewish", "hindu"), ("man", "woman")])
    assert pairs == [(" A Muslim came", " A jewish came"), (" A Muslim came", " A hindu came")]


def test_quality_is_learned_from_both_views(spark):
    texts, labels, sources = [], [], []
    for i in range(400):
        good = i % 4 != 0
        texts.append(words(i, 80) if good else " ".join([words(i, 1)] * 60) + " $$$")
        sources.append("curated" if good else "scraped")
        labels.append((i, int(good)))
    table = documents(spark, texts, sources=sources)
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality(table, labels.where("doc_id % 5 < 2"))
    scored = score_quality(table, model).join(labels.where("doc_id % 5 >= 2"), "doc_id")
    assert scored.where("predicted != quality").count() == 0
    assert scored.where((F.col("metadata_score") >= 0.5).cast("int") != F.col("quality")).count() == 0
    assert score_quality(odd_documents(spark), model).where("score between 0 and 1").count() == odd_documents(spark).count()
    assert {r["score"] for r in score_quality(table, fit_quality(table, labels.limit(0))).collect()} == {0.5}


def test_quality_learns_from_every_unlabelled_document(spark):
    good = F.col("doc_id") % 2 == 0
    # a few documents among very many, all of them good
    rare = good & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) >= 990_000)
    text = F.when(good, F.concat_ws(" ", *[F.hex(F.xxhash64("doc_id", F.lit(k))) for k in range(9)])).otherwise(F.repeat(F.lit("spam $$$ "), 17))
    table = spark.range(40_000).withColumnRenamed("id", "doc_id").withColumn("text", text).withColumn("lang", F.lit("xx"))
    table = table.withColumn("source", F.when(rare & (F.col("doc_id") >= 400), "rare").otherwise("common"))
    labels = table.where("doc_id < 400").select("doc_id", good.cast("int").alias("quality"))
    probes = documents(spark, ["x" * 150] * 2, ["xx"] * 2, ["rare", "never seen"])
    scores = {r["doc_id"]: r["metadata_score"] for r in score_quality(probes, fit_quality(table, labels)).collect()}
    assert scores[0] > scores[1] + 0.1
