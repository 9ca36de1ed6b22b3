"""A log-bilinear language model: learned from all training documents, scoring whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import discard, saved, schema_of
from claimrisk.llm.words import as_list, slices, split_words

#: Closes each text and counts as a token. No word contains white space.
END = "\n"


@dataclass
class LogBilinear:
    """Vectors of classes as context (``seen``) and as prediction (``next``), a matrix per position of the
    context, and a bias per class. The last row of ``seen`` stands for what precedes a text."""

    seen: np.ndarray
    mixing: np.ndarray
    next: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray, context: int, size: int) -> LogBilinear:
        rng = np.random.default_rng(0)
        mixing = np.stack([np.eye(size, dtype=np.float32) / (1 + k) for k in range(context)])
        return cls(rng.normal(0, 0.1, (len(share) + 1, size)).astype(np.float32), mixing,
                   rng.normal(0, 0.1, (len(share), size)).astype(np.float32), np.log(share).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.seen, self.mixing, self.next, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def like(self, flat: np.ndarray) -> LogBilinear:
        ends = np.cumsum([p.size for p in self.parts()])[:-1]
        return LogBilinear(*[x.reshape(p.shape).astype(np.float32)
                             for x, p in zip(np.split(flat, ends), self.parts())])

    def expected(self, context: np.ndarray) -> np.ndarray:
        return sum(self.seen[context[:, k]] @ self.mixing[k] for k in range(context.shape[1]))

    def log_probabilities(self, context: np.ndarray, target: np.ndarray, rows: int = 8192) -> np.ndarray:
        """Normalised natural log-probability of each target class, by products over batches of contexts.

        Contexts that occur several times are summed over all classes once.
        """
        key = context @ len(self.seen) ** np.arange(context.shape[1])
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        expected = self.expected(context[first])
        total = np.empty(len(first), dtype=np.float32)
        for a in range(0, len(first), rows):
            score = expected[a:a + rows] @ self.next.T
            score += self.bias
            top = score.max(axis=1)
            score -= top[:, None]
            total[a:a + rows] = top + np.log(np.exp(score, out=score).sum(axis=1))
        own = np.einsum("ij,ij->i", expected[which], self.next[target]) + self.bias[target]
        return own.astype(np.float64) - total[which]

    def learn(self, context: np.ndarray, target: np.ndarray, share: np.ndarray, rng: np.random.Generator,
              memory: list[np.ndarray], rate: float, batch: int = 1024, noise: int = 24) -> None:
        """One pass of noise-contrastive estimation: tell each target from ``noise`` draws of the class shares.

        A batch shares its draws, so that all scores are matrix products. Steps are scaled by AdaGrad.
        """
        size, log_noise = self.seen.shape[1], np.log(noise * share).astype(np.float32)
        bounds = np.cumsum(share)
        order = rng.permutation(len(target))
        for a in range(0, len(order), batch):
            c, w = context[order[a:a + batch]], target[order[a:a + batch]]
            drawn = np.minimum(np.searchsorted(bounds, rng.random(noise)), len(share) - 1)
            past = [self.seen[c[:, k]] for k in range(c.shape[1])]
            r = sum(p @ m for p, m in zip(past, self.mixing))
            real = 1 / (1 + np.exp((r * self.next[w]).sum(axis=1) + self.bias[w] - log_noise[w]))
            false = -1 / (1 + np.exp(-(r @ self.next[drawn].T + self.bias[drawn] - log_noise[drawn])))
            up = real[:, None] * self.next[w] + false @ self.next[drawn]
            index = np.concatenate([w, drawn])
            values = np.concatenate([real[:, None] * r, false.T @ r])
            slopes = [
                _summed(c.T.ravel(), np.concatenate([up @ m.T for m in self.mixing]), len(self.seen), size),
                np.stack([p.T @ up for p in past]),
                _summed(index, values, len(self.next), size),
                np.bincount(index, weights=np.concatenate([real, false.sum(axis=0)]), minlength=len(self.bias))]
            for part, slope, squares in zip(self.parts(), slopes, memory):
                slope = slope / len(w)
                squares += slope**2
                part += rate * slope / (np.sqrt(squares) + 1e-4)


def _summed(index: np.ndarray, values: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each index."""
    at = (index[:, None] * size + np.arange(size)).ravel()
    return np.bincount(at, weights=values.ravel(), minlength=rows * size).reshape(rows, size)


def _contexts(classes: np.ndarray, lengths: np.ndarray, context: int, outside: int) -> np.ndarray:
    """The ``context`` classes before each token, nearest first; ``outside`` stands before each text."""
    position = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.full((len(classes), context), outside, dtype=np.int64)
    for k in range(context):
        inside = position > k
        out[inside, k] = classes[np.flatnonzero(inside) - k - 1]
    return out


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as positions in a word list of the block, and that list with its training counts."""
    block = TaskContext.get().partitionId() << 33
    names = ["id", "held_out", "block", "codes", "words", "counts"]
    for batch in slices(batches, 5000):
        n, words = batch.num_rows, split_words(batch.column(2), lower=True)
        size = len(words.vocabulary)
        codes = np.insert(words.codes, words.starts[1:], size).astype(np.int32)
        ends = words.starts + np.arange(n + 1)
        trained = np.repeat(~batch.column(1).to_numpy(zero_copy_only=False), np.diff(ends))
        counts = np.bincount(codes[trained], minlength=size + 1)
        none = pa.nulls(n, pa.list_(pa.string())), pa.nulls(n, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(np.full(n, block)),
             pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(codes)), *none], names=names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, batch.column(0).type), pa.nulls(1, pa.bool_()), pa.array([block]),
             pa.nulls(1, pa.list_(pa.int32())), pa.array([[*as_list(words.vocabulary), END]], pa.list_(pa.string())),
             pa.array([counts.tolist()], pa.list_(pa.int64()))], names=names)
        block += 1


def _scorer(total: int, distinct: int, n_top: int, rest: np.ndarray, kinds: np.ndarray):
    """Per document: classes of its tokens, and what depends on word counts alone.

    ``rest`` and ``kinds`` have the tokens and words of each class that several words share.
    """
    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        place = words.column("place").to_numpy()
        count, cls = np.zeros(len(place)), np.zeros(len(place), dtype=np.int16)
        count[place], cls[place] = words.column("c").to_numpy(), words.column("class").to_numpy()
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
        shared = np.maximum(cls - n_top, 0)
        inside = np.where(cls >= n_top, np.log10((count + 0.1) / (rest[shared] + 0.1 * (kinds[shared] + 1))), 0)
        lists = pa.concat_arrays(docs.column("codes").chunks)
        codes, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        doc = np.repeat(np.arange(len(lists)), lengths)

        def summed(values: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(doc, weights=values[codes], minlength=len(lists)))

        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.table({
            "id": docs.column("id"), "held_out": docs.column("held_out"), "n_tokens": pa.array(lengths.astype(np.int64)),
            "n_known": summed((count > 0).astype(float)).cast(pa.int64()), "base_score": summed(base),
            "within": summed(inside), "classes": pa.ListArray.from_arrays(pa.array(ends), pa.array(cls[codes]))})
    return run


def _class_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy())


def _trained(encoded: DataFrame, model: LogBilinear, share: np.ndarray, context: int, rounds: int) -> LogBilinear:
    """Each round, every task learns from its part of the documents, and the models are averaged by tokens."""
    memory = np.full(model.flat().shape, 1e-3)
    for turn in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], model=model, memory=memory, turn=turn):
            own, seen = model.like(model.flat()), 0
            squares = [x.astype(np.float64) for x in _split_like(memory, own)]
            rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in slices(batches, 1000):
                target, lengths = _class_lists(batch.column(0))
                own.learn(_contexts(target, lengths, context, len(share)), target, share, rng, squares, rate=0.05)
                seen += len(target)
            if seen:
                flat = own.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat * seen),
                     pa.array(np.concatenate([x.ravel() for x in squares]) * seen), pa.array(np.full(len(flat), seen))],
                    names=["place", "value", "squares", "n"])

        part = encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64("classes"), F.lit(rounds)) == turn))
        sums = part.select("classes").mapInArrow(
            learn, "place long, value double, squares double, n long").groupBy("place").agg(
            F.sum("value").alias("value"), F.sum("squares").alias("squares"), F.sum("n").alias("n")).toArrow()
        if sums.num_rows:
            place, n = sums.column("place").to_numpy(), sums.column("n").to_numpy()
            flat, memory = np.zeros(len(place)), memory.copy()
            flat[place] = sums.column("value").to_numpy() / n
            memory[place] = sums.column("squares").to_numpy() / n
            model = model.like(flat)
    return model


def _split_like(flat: np.ndarray, model: LogBilinear) -> list[np.ndarray]:
    ends = np.cumsum([p.size for p in model.parts()])[:-1]
    return [x.reshape(p.shape) for x, p in zip(np.split(flat, ends), model.parts())]


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                classes: int = 384, endings: int = 255, size: int = 16, context: int = 3, rounds: int = 4) -> DataFrame:
    """Train on the documents that aren't ``held_out`` and score all of them.

    Returns one row per input row: the id, held_out, n_tokens, n_known (tokens of words seen in training),
    train_tokens, base_score (unigram log10 probability with 0.1 added to each count) and score (the
    model's log10 probability of the text).

    The ``classes`` most frequent words are classes of their own. All others, however many there are, fall into
    ``endings`` classes by their last two characters, which tell much about a word's language and form. The model
    gives the class of each token from the ``context`` before it. A rarer word's probability is that of its class
    times its share in it, where words never seen have one place. All probabilities sum to 1.

    Each document belongs to a block with its own word list, so words meet their corpus counts once per block
    rather than once per token. Null and empty texts consist of the end token. A null ``held_out`` counts as
    held out. Ids may be null or repeat; other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                      F.col(text_col).cast("string").alias("text"))
    coded = saved(own.mapInArrow(_coded, schema_of(
        docs, id_col, "held_out boolean, block long, codes array<int>, words array<string>, counts array<long>")), "coded")
    words = coded.where("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias(
        "place", "word")).select("block", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("n"))
    counts = saved(words.groupBy("word").agg(F.sum("n").alias("c")), "counts")
    total, distinct = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.where("c > 0").orderBy(F.desc("c"), "word").limit(classes).collect()
    frequent = docs.sparkSession.createDataFrame([(r["word"], i) for i, r in enumerate(top)], "word string, class int")
    ending = (len(top) + F.pmod(F.xxhash64(F.substring("word", -2, 2)), F.lit(endings))).cast("int")
    known = counts.join(F.broadcast(frequent), "word", "left").select("word", "c", F.coalesce("class", ending).alias("class"))
    rest, kinds = np.zeros(endings), np.zeros(endings)
    for r in known.where((F.col("class") >= len(top)) & (F.col("c") > 0)).groupBy("class").agg(
            F.sum("c").alias("c"), F.count("*").alias("words")).collect():
        rest[r["class"] - len(top)], kinds[r["class"] - len(top)] = r["c"], r["words"]
    found = words.select("block", "place", "word").join(known, "word").select(
        F.col("block").alias("of_block"), "place", "c", "class")

    top_counts = np.array([r["c"] for r in top], dtype=np.float64)
    encoded = saved(coded.where("codes is not null").select("id", "held_out", "block", "codes").groupBy("block").cogroup(
        found.groupBy("of_block")).applyInArrow(_scorer(total, distinct, len(top), rest, kinds), schema_of(
            docs, id_col, "held_out boolean, n_tokens long, n_known long, base_score double, within double, "
                          "classes array<short>")), "encoded")
    for table in (coded, counts):
        discard(table)

    share = np.append(top_counts, rest) + 0.1
    share /= share.sum()
    model = _trained(encoded, LogBilinear.start(share, context, size), share, context, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            target, lengths = _class_lists(batch.column(6))
            logs = model.log_probabilities(_contexts(target, lengths, context, len(share)), target) / np.log(10)
            sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=logs, minlength=len(lengths))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.full(len(lengths), total)), batch.column(4),
                 pa.array(sums + batch.column(5).to_numpy())],
                names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return encoded.mapInArrow(score, schema_of(
        docs, id_col, "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                      "score double")).withColumnRenamed("id", id_col)
