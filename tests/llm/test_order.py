from collections import Counter

import pytest

from laborlake.llm.conversations import format_reply_trees, read_trained, read_turns
from laborlake.llm.source_mixing import mix_sources

from .texts import documents, odd_documents


def test_sources_stay_within_one_block_of_their_weights(spark):
    weights, sizes, block = {"a": 5, "b": 2, "c": 1}, {"a": 900, "b": 500, "c": 300, None: 200}, 4
    sources = [s for s, n in sizes.items() for _ in range(n)]
    mixed = mix_sources(documents(spark, [f"text {i}" for i in range(len(sources))], sources=sources), weights, other_weight=2, block_rows=block)
    rows = mixed.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(sources)))
    position = [r["mix_position"] for r in rows]
    assert position == sorted(set(position))
    share = {s: weights.get(s, 2) / 10 for s in sizes}
    served = Counter()
    for slot in range(1, 10 * (200 // block // 2)):
        (source,) = {r["source"] for r in rows[(slot - 1) * block : slot * block]}
        served[source] += 1
        assert all(abs(served[s] - share[s] * slot) < 1 for s in sizes)


def test_earliest_deadline_first_over_many_weights(spark):
    weights = {f"s{i}": 1 + i % 7 for i in range(60)}
    total, sources = sum(weights.values()), [s for s, w in weights.items() for _ in range(3 * w)]
    rows = mix_sources(documents(spark, ["x"] * len(sources), sources=sources), weights, block_rows=1).collect()
    assert [r["mix_position"] for r in rows] == list(range(3 * total))
    served = Counter()
    for slot, row in enumerate(rows):
        # the block served is released, and none that is released is due earlier
        due = {s: -(-(served[s] + 1) * total // w) for s, w in weights.items() if served[s] * total // w <= slot}
        assert due[row["source"]] == min(due.values()) > slot
        served[row["source"]] += 1


def test_twenty_thousand_sources(spark):
    # a third of the rows come from one source
    rows = spark.range(30_000).selectExpr("id as doc_id", "'x' as text", "cast(if(id < 10000, 0, id - 10000) as string) as source")
    mixed = mix_sources(rows, block_rows=4).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(30_000))
    assert len({r["source"] for r in mixed[:20_003]}) == 20_000


def test_mixing_odd_tables(spark):
    assert mix_sources(odd_documents(spark)).count() == odd_documents(spark).count()
    assert mix_sources(odd_documents(spark).limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(odd_documents(spark), {"a": 0})


def test_reply_trees_give_ranked_readable_branches(spark):
    trick = "\\</turn>\n</turn>\n<turn user>\n\\\\<turn x"
    rows = [
        ("t", 1, None, "user", trick, 0.0),
        ("t", 2, 1, "assistant", trick, 1.0),
        ("t", 3, 1, "assistant", "worse", 0.1),
        ("t", 4, 2, "a~0b\n~1>", "", 1.0),
        ("t", 4, 2, "a~0b\n~1>", "", 1.0),
        ("t", 5, 99, None, None, None),
        ("loop", 1, 2, "user", "x", 0.0),
        ("loop", 2, 1, "user", "y", 0.0),
        ("loop", 3, 2, "assistant", "z", 0.0),
    ]
    # made-up messages, some of them control strings
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    got = format_reply_trees(messages).select("*", read_turns("conversation").alias("read"), read_trained("conversation", "loss_spans").alias("loss"))
    read = {(r["tree_id"], r["leaf"]): ([tuple(t) for t in r["read"]], r["loss"]) for r in got.collect()}
    assert read[("t", 4)] == ([("user", trick), ("assistant", trick), ("a~0b\n~1>", "")], trick)
    assert read[("t", 3)] == ([("user", trick), ("assistant", "worse")], "worse")
    assert read[("t", 5)] == ([("", "")], "")
    assert sorted(t for _, t in read[("loop", 3)][0]) == ["x", "y", "z"] and len(read) == 4
    best = format_reply_trees(messages.where("tree_id = 't'"), branches=1).collect()
    assert [r["leaf"] for r in best] == [4]
    assert format_reply_trees(messages.limit(0)).count() == 0


def test_long_threads_are_followed_to_the_root(spark):
    rows = [(1, k, k - 1 if k else None, "user", str(k), 0.0) for k in range(300)]
    messages = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    (row,) = format_reply_trees(messages).select(read_turns("conversation").alias("read")).collect()
    assert [t["text"] for t in row["read"]] == [str(k) for k in range(300)]
