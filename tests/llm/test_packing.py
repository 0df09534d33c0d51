import os
from collections import defaultdict

import numpy as np
import pytest

from laborlake.llm.packing import pack_documents

from .texts import documents, odd_documents, words


def test_every_token_has_one_place_in_full_sequences(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [words(k, (k * k) % 700) for k in range(300)] + [None, "", "it's 12,5  €\n\n<|endoftext|> é", words(5, 20_000), *[words(8, 90)] * 40]
    rows = pack_documents(documents(spark, texts).repartition(3), special_tokens={"<|endoftext|>": 50256}, step_tokens=4096, pool=50).collect()

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert len(r["tokens"]) == 4 * r["length"] > 0
    for k, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[k], key=lambda r: r["start"])
        assert np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in own]).tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}

    steps, short = defaultdict(list), 0
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        size, context = sum(r["length"] for r in own), own[0]["context"]
        assert size <= context and len({(r["context"], r["step_group"]) for r in own}) == 1
        short += size < context
        steps[context, own[0]["step_group"]].append(sum(r["length"] ** 2 for r in own) / context**2)
    assert short <= 3
    for context in {c for c, _ in steps}:
        loads = [v for (c, _), v in steps.items() if c == context]
        assert max(map(len, loads)) * context <= 4096 and max(map(len, loads)) - min(map(len, loads)) <= 1
        if len(loads) > 3:
            assert max(map(np.mean, loads)) - min(map(np.mean, loads)) < 0.3


def test_odd_and_missing_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    table = odd_documents(spark)
    rows = pack_documents(table).collect()
    assert sum(r["start"] == 0 for r in rows) == table.count()
    assert pack_documents(table.limit(0)).count() == 0
