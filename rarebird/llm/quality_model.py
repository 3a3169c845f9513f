"""Classify documents by quality from the shape of their text.

Features count characters by kind and repeated words, lines and passages, so they
carry over between languages.  The classifier is the additive model of
:mod:`rarebird.llm.additive_model`; its tables are small and travel with the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.additive_model import AdditiveModel, fit_additive
from rarebird.llm.text_arrays import Hasher, chunks, words
from rarebird.llm.text_measures import _ASCII_WHITE, _kinds, lines, per_text, repeat_words, repeated, spans_sum
from rarebird.sources.tables import read_table

THRESHOLD = 0.7
TRAINING_ROWS = 100_000

_CHARACTERS = _kinds(
    bytes(b for b in range(256) if b not in _ASCII_WHITE and b & 0xC0 != 0x80),
    bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("0"), ord("9") + 1)), b".,;:", b"!?", b"#*$%&|<>@~^_=+\\/[]{}", b"\n",
)
FEATURES = (
    "log_words", "word_length", "upper", "digits", "stops", "exclaims", "symbols", "line_breaks",
    "distinct_words", "same_as_last", "repeated_3", "repeated_8", "repeated_lines", "short_words", "long_words",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all are 0 for a null text or one without words."""
    found_rows = [np.zeros((0, len(FEATURES)), np.float32)]
    for chunk in chunks(texts):
        found = words(chunk)
        hasher = Hasher(chunk.data, fold_case=True)
        value = hasher(found.starts, found.ends)
        n, length = np.maximum(found.counts, 1), found.ends - found.starts
        chars, upper, digits, stops, exclaims, symbols, breaks = (per_text(chunk, kind) for kind in _CHARACTERS)
        _, later = repeated(found.rows, value)
        same = np.zeros(len(value), dtype=np.int64)
        same[1:] = (value[1:] == value[:-1]) & (found.rows[1:] == found.rows[:-1])
        start, end, row = lines(chunk, found)
        _, later_line = repeated(row, hasher(start, end))
        at_least_one = np.maximum(chars, 1)
        columns = [
            np.log1p(found.counts), chars / n, upper / at_least_one, digits / at_least_one, stops / n, exclaims / n, symbols / at_least_one,
            breaks / n, 1 - spans_sum(later, found.first) / n, spans_sum(same, found.first) / n, repeat_words(value, found, 3) / n,
            repeat_words(value, found, 8) / n, np.bincount(row[later_line], minlength=chunk.rows) / np.maximum(np.bincount(row, minlength=chunk.rows), 1),
            spans_sum(length <= 2, found.first) / n, spans_sum(length >= 12, found.first) / n,
        ]
        found_rows.append(np.where(found.counts[:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32))
    return np.concatenate(found_rows)


def _feature_array(texts: pa.Array) -> pa.Array:
    features = text_features(texts)
    offsets = np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.ravel()))


def with_features(documents: DataFrame) -> DataFrame:
    return documents.withColumn("features", F.arrow_udf(_feature_array, "array<float>")("text"))


def fit_quality(labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on ``features`` and ``label`` (0 or 1; rows without a label are left out).

    The model has a few thousand parameters, so ``most_rows`` rows settle it; beyond
    that number, the rows with the smallest hash of their features are taken.
    """
    rows = labelled.where("label IS NOT NULL").select("features", "label")
    rows = rows.orderBy(F.xxhash64("features"), "label").limit(most_rows).toArrow()
    features = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_additive(features, rows["label"].to_numpy())


def quality_score(model: AdditiveModel, features: str = "features") -> Column:
    """Probability that the text is good, from a column of features."""

    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    return F.arrow_udf(score, "double")(features)


def score_quality(documents: DataFrame, labels: DataFrame, training: Column | None = None) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) to each document; ``text`` is dropped.

    ``labels`` has ``doc_id`` and ``quality``; only documents that satisfy
    ``training`` teach.  Null and empty texts get the score of a text without words;
    without any label the score is one half; rows with a null or repeated id are
    scored like any other; earlier columns of the added names are replaced.
    """
    known = with_features(documents.drop("features", "score", "predicted")).drop("text").checkpoint()
    taught = known.where(training) if training is not None else known
    taught = taught.select("doc_id", "features").join(labels.select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"]), "doc_id")
    scored = known.withColumn("score", quality_score(fit_quality(taught))).drop("features")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that the classifier predicts to be good, with all their columns.

    It learns from all labelled documents, or the ``most_rows`` of smallest hash of the
    id.  Texts without words score like others of their kind; without labels, or with
    labels of one kind only, all stay.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("label")).dropna().dropDuplicates(["_id"])
    sample = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    taught = documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id"))
    model = fit_quality(with_features(taught), most_rows)
    if not any(table.any() for table in model.tables):
        return documents

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(texts)))

    return documents.where(F.arrow_udf(score, "double")("text") >= THRESHOLD)


def held_out(remainder: int, folds: int) -> Column:
    """Documents whose CRC-32 of the id leaves this remainder; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(False))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of ``documents``, learned from three quarters of ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(docs, labels, ~held_out(2, 4))
    return scored.select("doc_id", held_out(2, 4).alias("held_out"), "score", "predicted")
