import corpus_pipeline

from .texts import documents, words


def test_documents_without_language_labels_are_kept(spark):
    texts = [words(1, 40), "日本語", "é", "12 + 30", " \n", "", None]
    table = documents(spark, texts, [None] * len(texts))
    kept = corpus_pipeline.identify_language(spark, table, "")
    assert kept.columns == table.columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(0, None), (1, None), (2, None)}



def corpus(spark):
    """Made-up documents: a text, two copies of it, texts that share a passage,
    one with a benchmark item, and rows without text or id."""
    shared, item = words(700, 60), words(800, 30)
    texts = [words(1, 200), words(1, 200).upper(), words(1, 198), *[f"{words(k, 90)} {shared} {words(k + 50, 90)}" for k in (10, 11)], f"{words(20, 90)} {item} {words(21, 90)}", words(30, 5), None, " "]
    sources = ["a", "b", "a", "a", "b", "a", None, "a", "b"]
    table = documents(spark, texts, ["xx"] * len(texts), sources)
    return table.unionAll(table.where("doc_id = 6").selectExpr("cast(null as bigint) doc_id", *table.columns[1:])), shared, item


def test_each_stage_drops_only_what_it_looks_for(spark, tmp_path):
    table, shared, item = corpus(spark)
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    count = table.count()
    found = {name: stage(spark, table, str(tmp_path)) for name, stage in corpus_pipeline.STAGES}
    assert all(found[name].columns == table.columns for name in list(found)[:-1])
    assert found["language"].count() == count - 2 and found["language"].where("text is null or text = ' '").count() == 0
    near = found["near_duplicates"].collect()
    assert {r["doc_id"] for r in near} == {None, 0, 3, 4, 5, 6, 7, 8}
    texts = {r["doc_id"]: r["text"] for r in found["repeated_passages"].collect()}
    assert shared in texts[3] and shared not in texts[4] and texts[4].startswith(words(11, 90))
    assert found["benchmark_leaks"].count() == count - 1 and 5 not in {r["doc_id"] for r in found["benchmark_leaks"].collect()}
    assert found["source_mix"].count() == count


def test_a_whole_run_and_one_on_an_empty_table(spark, tmp_path):
    table, _, item = corpus(spark)
    for name, rows in (("full", table), ("empty", table.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {0, 3, 4, 6} <= {r["doc_id"] for r in kept} <= {None, 0, 3, 4, 6}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
