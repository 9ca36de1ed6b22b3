"""Document operators against brute force, exact round trips and held-out accuracy, on small rows."""

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm import bytepairs, language_model, neardup, packing, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, id string, bucket long"
WORDS = {"en": "the of and to in is that it was for on are with as river stone house garden".split(),
         "de": "der die und in den von zu das mit sich des auf für ist fluss stein haus garten".split()}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "ly", "en", ","]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies and odd rows; two columns clash with internal names."""
    rng = random.Random(5)
    texts = [(_text(rng, rng.choice(["en", "de"]), rng.randint(1, 150))) for _ in range(150)]
    for k in range(60):
        words = texts[k % 12].split(" ")
        for _ in range(rng.randint(0, 1 + len(words) // 12)):
            words[rng.randrange(len(words))] = rng.choice(["brook", "rock", "cottage"])
        texts.append(" ".join(words))
    texts += [None, "", "  \n\t ", "one", "one", "One", "a b €", "x" * 30000, "word " * 20000, texts[0]]
    return [(i, t, None if i % 7 == 0 else "en", "x", -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text, lower=True):
    text = text or ""
    if lower:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return text.encode().split()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, width):
    sets = {}
    for i, text, *_ in rows:
        w = _words(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    got = neardup.near_duplicates(docs, width=width).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), find(r["doc_id"]))
        assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_links_within_a_family_just_below_the_limit(spark):
    """Invented texts: each replaces 27 words of a common one, and pairs replace 14 of them at the same places."""
    rng = random.Random(4)
    texts = []
    for i in range(200):
        places = rng.sample(range(400), 27)
        if i >= 180 and i % 2:
            places = before[:14] + [p for p in places if p not in before][:13]
        before = places
        words = [f"w{k}" for k in range(2004)]
        for p in places:
            words[5 * p + 2] = f"own{i}x{p}"
        texts.append(words)
    sets = [{tuple(w[k:k + 5]) for k in range(2000)} for w in texts]
    linked = {(i, j) for j in range(200) for i in range(j) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}
    assert linked == {(i, i + 1) for i in range(180, 200, 2)}
    docs = spark.createDataFrame([(i, " ".join(w), "en", "", 0) for i, w in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: i - (i >= 180 and i % 2) for i in range(200)}


def test_quality_measures_and_verdicts(docs, rows):
    references = quality.language_references(docs)
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, references).collect()}
    for i, text, *_ in rows:
        w, text = _words(text, lower=False), text or ""
        runs = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + d for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.encode().strip()]
        expected = (len(w), sum(len(x.decode()) for x in w), sum(text.count(c) for c in "#*$%&|<>"),
                    len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][m] for m in quality.MEASURES) == expected
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))


def test_unusual_characters_are_rejected(spark):
    rng = random.Random(1)
    clean = [(i, _text(rng, "en", 200), "en", "", 0) for i in range(40)]
    noisy = [(100 + i, "%% ".join(_text(rng, "en", 200).split()), "en", "", 0) for i in range(3)]
    docs = spark.createDataFrame(clean + noisy, SCHEMA)
    kept = quality.judge_quality(docs, quality.language_references(docs)).where("kept").collect()
    assert {r["doc_id"] for r in kept} == {r[0] for r in clean}


def test_rare_languages_are_judged_by_their_own_text(spark):
    """Invented texts: a little Russian, and one document of a language that has no other, beside much English."""
    rng = random.Random(6)
    russian = "и в не на я что тот быть с а весь это как она по но река камень дом сад".split()
    greek = "και το να του η της με που την από για είναι στο ποτάμι πέτρα σπίτι".split()
    rows = [(i, _text(rng, "en", 20000), "en", "", 0) for i in range(40)]
    rows += [(100 + i, " ".join(rng.choices(russian, k=200)), "ru", "", 0) for i in range(30)]
    rows += [(200, " ".join(rng.choice(greek) + str(k) for k in range(200)), "el", "", 0),
             (201, "%% ".join(rng.choices(russian, k=200)), "ru", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, quality.language_references(docs)).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {201}
    assert got[200]["char_distance"] is None and got[100]["char_distance"] < 0.28


def test_toxic_documents_are_found_among_unseen_ones(spark):
    """The insults and their endings are made up for the test."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        words, toxic = _text(rng, "en", 80).split(), i % 6 == 0
        if toxic:
            words[rng.randrange(80)] = "grumblef" + rng.choice(["ot", "ink", "ast", "ust", "ile", "orm"])
        rows.append((i, " ".join(words), "en", "", 0))
        if i % 3 == 0:
            labels.append((i, int(toxic), int(i % 9 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, "en", "", 0), (5001, "", None, "", 0)], SCHEMA)
    chain = toxicity.fit_chain(docs, spark.createDataFrame(labels, "doc_id long, toxic int, other int"), ["other", "toxic"])
    found = {r["doc_id"] for r in toxicity.score_toxicity(docs, chain).where("is_toxic").collect()}
    assert found == {i for i in range(1200) if i % 6 == 0}


def test_packing_keeps_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, window=256, shard_tokens=4000).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append(p)
    for i, text, *_ in rows:
        own = sorted(of_doc[i], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], dtype="<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    for own in of_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own]).tolist()
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1].bit_count() == 1


def test_word_tokenizer_keeps_no_words_and_equals_the_library():
    # made-up words, each of them new
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdeSTDé'ßÀŽ,.57×漢\u0301\x7f"))
    tokenizer = packing.WordTokenizer.of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    for _ in range(20):
        texts = [" ".join("".join(rng.choice(letters, 12)) for _ in range(100)) for _ in range(20)]
        ids, starts = tokenizer.encode(pa.array(texts), 2)
    library = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [i for own in library for i in [*own.ids, 2]] and starts[1] == len(library[0].ids) + 1
    del texts, ids, starts, library
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1_000_000


def test_similar_documents_meet_wherever_they_lie(spark):
    """Pairs share half of their words and lie far apart; shards hold 40 of the 800 documents."""
    rng = np.random.default_rng(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = sorted(w[:-4] for w in Tokenizer.from_file(path).get_vocab() if w[:-4].isalpha() and w.endswith("</w>"))[::10]
    pairs = [rng.choice(words, 60) for _ in range(400)]
    texts = [" ".join(p if half == 0 else np.concatenate([p[:40], rng.choice(words, 20)])) for half in (0, 1) for p in pairs]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(7)
    tokens = packing.WordTokenizer.of(path).encode(pa.array(texts), 2)[1][-1] // 20
    found = collections.defaultdict(set)
    for p in packing.pack_documents(docs, path, window=1024, shard_tokens=int(tokens)).collect():
        found[p["doc_id"]].add(p["sequence_id"])
    together = sum(bool(found[i] & found[i + 400]) for i in range(400)) / 400
    assert together > 0.3  # by chance one in a hundred


def test_byte_pairs_equal_the_library_and_come_back(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        library = tiktoken.Encoding("test", pat_str=bytepairs.PATTERN, mergeable_ranks=bytepairs.read_ranks(lines),
                                    special_tokens={})
    encoded = bytepairs.encode_texts(docs, path).withColumn("back", bytepairs.decoded_bytes(F.col("ids"), path))
    got = {r["doc_id"]: r for r in encoded.collect()}
    for i, text, *_ in rows:
        assert got[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(got[i]["back"]) == (text or "").encode()


def test_language_model_is_normalised_and_beats_word_counts(docs, rows):
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 10 == 0, classes=16).collect()}
    counts = collections.Counter()
    for i, text, *_ in rows:
        if i % 10:
            counts.update([*_words(text), None])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*_words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        r = got[i]
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == total and r["held_out"] == (i % 10 == 0)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
    unseen = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    model = language_model.LogBilinear.start(np.full(9, 1 / 9), 2, 4)
    every = model.log_probabilities(np.tile([[3, 5]], (9, 1)), np.arange(9))
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-5)


def test_empty_tables_give_empty_results(spark, none):
    folder = os.environ["TOKENIZER_DIR"]
    chain = toxicity.fit_chain(none, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    for out in (neardup.near_duplicates(none), quality.judge_quality(none, quality.language_references(none)),
                toxicity.score_toxicity(none, chain), packing.pack_documents(none, os.path.join(folder, "word_bpe_49k.json")),
                bytepairs.encode_texts(none, os.path.join(folder, "byte_bpe_50k.tiktoken")),
                language_model.score_texts(none, F.lit(False))):
        assert out.count() == 0 and "doc_id" in out.columns


def test_repeated_ids_give_one_row_per_row(spark):
    # made-up texts: id 1 has two different ones, each with a copy under another id
    a, b = ("one two three four five six seven " * 3, "red green blue white black brown grey " * 3)
    rows = [(1, a), (1, b), (2, a), (3, b), (4, None)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 2, 3, 4]
    assert all(r["component_id"] == (4 if r["doc_id"] == 4 else 1) for r in got)


def test_near_duplicate_rounds_end_once_they_link_few(spark, monkeypatch):
    """120 invented texts in families of six that stay candidates, of which each round links a single pair."""
    rng = random.Random(3)
    rows = []
    for family in range(20):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        rows += [(6 * family + k, " ".join(words[:98] + [f"v{k}", f"u{k}"])) for k in range(6)]
    rounds, real = [], neardup._buckets

    def counted(members, bands, turn):
        rounds.append(turn)
        assert turn < 2, "each round repeats all candidates"
        return real(members, bands, turn)

    monkeypatch.setattr(neardup, "_buckets", counted)
    monkeypatch.setattr(neardup, "_confirmed", lambda pairs, sets, percent: pairs.select(
        F.col("component_a").alias("a"), F.col("component_b").alias("b")).limit(1))
    neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert 1 in rounds
