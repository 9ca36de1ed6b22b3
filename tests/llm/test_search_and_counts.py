"""Ranked search and token counts against plain computations over whole tables."""

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm import ranked_search as R
from claimrisk.llm.token_counts import count_tokens

# Texts made up for the tests.
ODD = [None, "", "   \n\t", "Don't stop<|endoftext|>now <|startoftext|>", "CAFÉ café ΣΣ ẞ", "x" * 5000,
       "a b c 12345 \x0b\x0c !!??", "İstanbul \U0001f600\U0001f600 \x00 \x1f", "word " * 3000]


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", folded)


def _ranked(items, docs, k):
    bags = {d: Counter(_terms(t)) for d, t in docs}
    full = [b for b in bags.values() if b]
    n, length = len(full), sum(sum(b.values()) for b in full)
    df = Counter(t for b in full for t in b)
    out = []
    for item, text in items:
        scores = []
        for d, bag in bags.items():
            m = 50 + (50 * sum(bag.values()) * n) // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(_terms(text)) if bag[t])
            if score > 0:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_plain_scoring(spark, sf001, monkeypatch):
    monkeypatch.setattr(R, "ITEM_ROWS", 30)  # several blocks of items
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    docs += [(10_000 + i, t) for i, t in enumerate([*ODD, docs[3][1], docs[3][1], docs[3][1]])]
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()][:70]
    items += [(9000, None), (9001, "zzzz-unknown"), (9002, docs[3][1])]
    got = R.search(spark.createDataFrame(items, "item_id long, text string"),
                   spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", F.lit("x")).repartition(4), k=7)
    assert sorted(map(tuple, got.collect())) == _ranked(items, docs, 7)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert R.search(none, some).count() == R.search(some, none).count() == 0


def test_token_counts_equal_whole_texts(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    docs += [(None, t) for t in ODD] + docs[:2]
    got = count_tokens(spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", F.lit(0)), path).collect()
    whole = Tokenizer.from_file(path)
    expected = [(d, len((t or "").encode()), n, n > 2048) for d, t in docs
                for n in [len(whole.encode(t or "", add_special_tokens=False).ids)]]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
