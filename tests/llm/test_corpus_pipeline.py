"""The stages from documents to packed sequences, one after another.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm.storage import kept


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(100))


def test_one_row_of_each_group_comes_through_whole(spark, scratch_dir):
    twice, unnamed, copied, other, nameless, alone = map(prose, range(6))
    rows = [(1, twice), (1, twice), (2, unnamed), (None, unnamed), (3, copied), (4, copied), (4, other),
            (None, nameless), (None, nameless), (None, alone), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
    want = [(1, twice), (2, unnamed), (3, copied), (4, other), (None, nameless), (None, alone), (5, ""), (6, "")]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(want, key=str)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sum(r.length for r in packed) == sum(len(tokenizer.encode(text).ids) + 1 for _, text in want)
