"""Score texts by a maximum-entropy language model with word classes.

A word's probability is that of its class given the words before it, times the word's
share of its class.  The first factor is a softmax over a few classes, whose weights
belong to hashed features: the last word, the word before it, and both together.  The
second follows from word counts over the whole training text.

Counts of frequent words travel with the tasks in a table of bounded size.  All other
words, which grow without bound, meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.fixed_tables import summed
from rarebird.llm.quality_model import held_out
from rarebird.llm.text_arrays import Chunk, Hasher, chunks, mix, words
from rarebird.session import work_path
from rarebird.sources.tables import read_table

CLASSES = 32
OWN_CLASS = 20  # most frequent words that are classes of their own
FEATURES = 1 << 13  # hashed values of each kind of feature
KINDS = 3
FREQUENT_WORDS = 1 << 18
ROUNDS = 3  # each learns from another part of the training texts
RATE = 0.5
PRIOR = 5.0
END, START = np.uint64(1), np.uint64(2)
HELD_WORDS = 1 << 21


def token_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words in lower case, closed by an end token, and the index of each text's first token."""
    found = words(chunk)
    value = Hasher(chunk.data, fold_case=True)(found.starts, found.ends)
    return np.insert(value, found.first[1:], END), found.first + np.arange(chunk.rows + 1)


def features(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token, its row in the weight table for each kind of feature."""
    last, skip = np.roll(tokens, 1), np.roll(tokens, 2)
    last[first[:-1]] = skip[first[:-1]] = START
    second = first[:-1] + 1
    skip[second[second < len(tokens)]] = START
    mask = np.uint64(FEATURES - 1)
    return np.stack([(value & mask).astype(np.int64) + kind * FEATURES for kind, value in enumerate((last, mix(skip), mix(last + mix(skip))))])


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` of all tokens.  Tasks add up what they hold before it is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> pa.RecordBatch:
            word, inverse = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            counts = np.bincount(inverse, weights=np.concatenate([c for _, c in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(counts)], ["word", "count"])

        for batch in batches:
            for chunk in chunks(batch["text"], 1 << 21):
                held.append(np.unique(token_hashes(chunk)[0], return_counts=True))
                size += len(held[-1][0])
                if size > HELD_WORDS:
                    yield total()
                    held, size = [], 0
        if held:
            yield total()

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class ClassModel:
    """Frequent words (sorted hashes), their classes and counts; class weights by feature."""

    word: np.ndarray
    word_class: np.ndarray
    log_share: np.ndarray  # of the word in its class
    log_count: np.ndarray  # of one more than the word's count
    bias: np.ndarray
    rare_size: int  # tokens and types of rare words, and one for unseen words
    weights: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the frequent words, and whether it is one."""
        at = np.minimum(np.searchsorted(self.word, tokens), max(len(self.word) - 1, 0))
        return at, (self.word[at] == tokens) if len(self.word) else np.zeros(len(tokens), bool)

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        at, known = self.look_up(tokens)
        return np.where(known, self.word_class[at], CLASSES - 1) if len(self.word) else np.full(len(tokens), CLASSES - 1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Of each class for each token, from its features."""
        total = self.weights[rows[0]]
        for kind in rows[1:]:
            total += self.weights[kind]
        total += self.bias
        total -= total.max(1, keepdims=True)
        np.exp(total, out=total)
        total /= total.sum(1, keepdims=True)
        return total


def word_classes(counts: DataFrame, tokens: int, types: int) -> ClassModel:
    """Classes of similar total frequency.  Words seen once, and those beyond the table's size, share the last class."""
    level = F.floor(8 * F.log2("count")).cast("int")
    levels = sorted(((r.level, r.n) for r in counts.where("count > 1").groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    lowest, held = 1 << 30, 0
    for value, n in levels:
        if held + n > FREQUENT_WORDS:
            break
        lowest, held = value, held + n
    table = counts.where((F.col("count") > 1) & (level >= lowest)).toArrow()
    word, count = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy().astype(float)
    order = np.lexsort((word, -count))
    word, count = word[order], count[order]

    group = np.arange(len(word))
    rest = count[OWN_CLASS:]
    if len(rest):
        group[OWN_CLASS:] = OWN_CLASS + np.minimum((np.cumsum(rest) - rest) / rest.sum() * (CLASSES - 1 - OWN_CLASS), CLASSES - 2 - OWN_CLASS).astype(int)
    mass = np.bincount(group, weights=count, minlength=CLASSES)
    rare = tokens - int(count.sum())
    mass[-1] = rare
    bias = np.log((mass + 1) / (tokens + CLASSES)).astype(np.float32)
    order = np.argsort(word)
    share = np.log10(count / mass[group]) if len(word) else count
    return ClassModel(
        word[order], group[order], share[order], np.log10(count + 1)[order], bias, rare + types - len(word) + 1,
        np.zeros((KINDS * FEATURES, CLASSES), dtype=np.float32),
    )


def train_classes(model: ClassModel, documents: DataFrame) -> None:
    """Fit the weights by gradient steps; tasks add up gradients over the texts of a round.

    The gradient is what was observed less what the model expected of each feature and
    class.  It is scaled by the expected count, as in Newton's method for one weight.
    """
    cells = KINDS * FEATURES * CLASSES
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))

    for this in range(ROUNDS):

        def gradient(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            observed, expected = np.zeros(cells, dtype=np.float32), np.zeros((KINDS * FEATURES, CLASSES), dtype=np.float32)
            for batch in batches:
                for chunk in chunks(batch["text"]):
                    tokens, first = token_hashes(chunk)
                    rows, target = features(tokens, first), model.classes(tokens)
                    chance = model.probabilities(rows)
                    for kind in rows:
                        np.add.at(observed, kind * CLASSES + target, 1)
                        order = np.argsort(kind, kind="stable")
                        row, start = np.unique(kind[order], return_index=True)
                        expected[row] += np.add.reduceat(chance[order], start, axis=0)
            return np.concatenate([observed - expected.ravel(), expected.ravel()])

        total = summed(documents.where(part == this).select("text"), gradient, 2 * cells, "float32")
        slope, expected = total.reshape(2, KINDS * FEATURES, CLASSES)
        model.weights += RATE * np.clip(slope / (expected + PRIOR), -1, 3)


def score_texts(documents: DataFrame, training: Column | None = None) -> DataFrame:
    """Add token counts and log10 probabilities to each document; ``text`` is dropped.

    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score`` (this
    model).  Documents that satisfy ``training`` teach.  A null or empty text is just its
    end; without training texts every token is unseen; rows of equal or null id are
    scored one by one; earlier columns of the added names are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    taught = documents.where(training) if training is not None else documents
    path = work_path(spark, "word_counts")
    count_words(taught).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    model = word_classes(counts, size.tokens, size.types)
    train_classes(model, taught)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for chunk in chunks(batch["text"]):
                tokens, first = token_hashes(chunk)
                at, known = model.look_up(tokens)
                chance = model.probabilities(features(tokens, first))
                target = np.where(known, model.word_class[at], CLASSES - 1) if len(model.word) else np.full(len(tokens), CLASSES - 1)
                own = np.log10(np.maximum(chance[np.arange(len(tokens)), target], 1e-30).astype(np.float64))
                frequent = np.where(known, model.log_count[at], 0.0) if len(model.word) else np.zeros(len(tokens))
                own += np.where(known, model.log_share[at], -np.log10(model.rare_size)) if len(model.word) else -np.log10(model.rare_size)
                offsets = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *rest.slice(chunk.first, chunk.rows).columns, pa.array(np.arange(chunk.rows) + number), pa.array(np.diff(first)),
                    pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(np.add.reduceat(frequent, first[:-1])),
                    pa.array(np.add.reduceat(own, first[:-1])), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[~known].view(np.int64))),
                ], [*rest.schema.names, "_row", "n_tokens", "_known", "_base", "_own", "_rare"])
                number += chunk.rows

    kept = documents.drop("text").schema
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "_row long, n_tokens long, _known long, _base double, _own double, _rare array<long>"])
    documents.mapInArrow(score, schema).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    rare = (
        texts.select("_row", F.explode("_rare").alias("word")).join(counts, "word")
        .groupBy("_row").agg(F.count(F.lit(1)).alias("_seen"), F.sum(F.log10(F.col("count") + 1)).alias("_log"))
    )
    found, extra = F.coalesce("_seen", F.lit(0)), F.coalesce("_log", F.lit(0.0))
    unit = float(np.log10(size.tokens + size.types + 1))
    return texts.drop("_rare").join(rare, "_row", "left").select(
        *[F.col(f"`{name}`") for name in kept.names], "n_tokens", (F.col("_known") + found).alias("n_known"), F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + extra - F.col("n_tokens") * unit).alias("base_score"), (F.col("_own") + extra).alias("score"),
    )


def documents_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document of ``documents`` under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(2, 7))
    return scored.select("doc_id", held_out(2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
