"""Score documents for toxicity after undoing disguised spelling.

Labelled documents teach which words and word beginnings mark toxic texts.  Evidence is
counted in two hashed tables of fixed size and taken at its cautious end, so a word seen
in few documents weighs little.  Disguised words are restored first
(:mod:`rarebird.llm.deobfuscation`) and weigh like their plain forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.deobfuscation import SYMBOLS, LetterModel, suspicious, trigram_counts
from rarebird.llm.fixed_tables import summed
from rarebird.llm.quality_model import held_out
from rarebird.llm.text_arrays import Chunk, Hasher, chunks, words
from rarebird.sources.tables import read_table

THRESHOLD = 0.7
TRAINING_ROWS = 100_000
CELL_BITS = 20
BEGINNINGS = (4, 5, 6)  # bytes
CAUTION = 2.0  # standard errors

_KEEP = np.ones(256, dtype=bool)
_KEEP[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = False


def restored_words(chunk: Chunk, model: LetterModel) -> Chunk:
    """The restored forms of a chunk's disguised words, as a chunk of the same texts."""
    texts: list[list[bytes]] = [[] for _ in range(chunk.rows)]
    known: dict[bytes, bytes] = {}
    for row, start, end in suspicious(chunk, words(chunk)):
        written = chunk.data[start:end].tobytes()
        if written not in known:
            known[written] = model.restore(written.decode("utf-8", "replace")).encode()
        texts[row].append(known[written])
    joined = [b" ".join(t) for t in texts]
    return Chunk(chunk.first, np.frombuffer(b"".join(joined), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in joined])]))


def word_cells(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """For each word without punctuation: its text, and the hashes of the word and of its beginnings."""
    keep = np.flatnonzero(_KEEP[chunk.data])
    bare = Chunk(chunk.first, chunk.data[keep], np.searchsorted(keep, chunk.starts))
    found = words(bare)
    hasher = Hasher(bare.data, fold_case=True)
    hashes = [hasher(found.starts, found.ends)]
    for size in BEGINNINGS:
        begin = hasher(found.starts, np.minimum(found.starts + size, found.ends)) + np.uint64(size)
        hashes.append(np.where(found.ends - found.starts > size, begin, hashes[0]))
    return found.rows, np.stack(hashes)


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << CELL_BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(CELL_BITS) & mask).astype(np.int64)


class Markers:
    """Cautious log-odds that a text with a given word or beginning is toxic."""

    def __init__(self, counts: np.ndarray, toxic: int, clean: int):
        with_it, without = counts.reshape(2, 2, -1).astype(float).transpose(1, 0, 2)
        odds = np.log((with_it + 0.5) / (toxic + 1)) - np.log((without + 0.5) / (clean + 1))
        spread = np.sqrt(1 / (with_it + 0.5) + 1 / (without + 0.5))
        self.weight = np.maximum(odds - CAUTION * spread, 0).astype(np.float32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each word: the strongest of its forms, each as weak as the weaker of its two cells."""
        first, second = _cells(hashes)
        return np.minimum(self.weight[0][first], self.weight[1][second]).max(0, initial=0)


def learn_letters(documents: DataFrame) -> LetterModel:
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                total += trigram_counts(chunk.data)
        return total

    return LetterModel(summed(documents.select("text"), count, SYMBOLS**3, "int64"))


def learn_markers(taught: DataFrame, letters: LetterModel) -> Markers:
    """From ``text`` and ``label`` (0 or 1): in how many texts of each label a cell occurs."""
    size = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, 2, size), dtype=np.int32)  # table, label reversed, cell
        documents = np.zeros(2, dtype=np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy()
            documents += np.bincount(1 - labels, minlength=2).astype(np.int32)
            for chunk in chunks(batch["text"]):
                parts = [word_cells(c) for c in (chunk, restored_words(chunk, letters))]
                rows = np.concatenate([np.broadcast_to(r, h.shape).ravel() for r, h in parts])
                for table, cell in enumerate(_cells(np.concatenate([h.ravel() for _, h in parts]))):
                    row, at = np.divmod(np.unique(rows * size + cell), size)
                    toxic = labels[chunk.first + row] == 1
                    total[table, 0] += np.bincount(at[toxic], minlength=size).astype(np.int32)
                    total[table, 1] += np.bincount(at[~toxic], minlength=size).astype(np.int32)
        return np.concatenate([total.ravel(), documents])

    counts = summed(taught.select("text", "label"), count, 4 * size + 2, "int32")
    return Markers(counts[:-2], int(counts[-2]), int(counts[-1]))


def evidence(texts: pa.Array, markers: Markers, letters: LetterModel) -> np.ndarray:
    """Per text: the strongest word's weight, the logarithm of the sum of weights, and weight per hundred words."""
    out = [np.zeros((0, 3))]
    for chunk in chunks(texts):
        strongest, total, count = np.zeros(chunk.rows), np.zeros(chunk.rows), np.ones(chunk.rows)
        for part in (chunk, restored_words(chunk, letters)):
            rows, hashes = word_cells(part)
            weight = markers.of(hashes)
            marked = np.flatnonzero(weight > 0.5)
            np.maximum.at(strongest, rows[marked], weight[marked])
            total += np.bincount(rows[marked], weights=weight[marked], minlength=chunk.rows)
            count += np.bincount(rows, minlength=chunk.rows)
        out.append(np.stack([strongest, np.log1p(total), np.log1p(100 * total / count)], axis=1))
    return np.concatenate(out)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta = beta + np.clip(step, -5, 5)
    return beta


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column | None = None, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``THRESHOLD`` on); ``text`` is dropped.

    ``labels`` has ``doc_id`` and ``toxic``.  At most ``most_rows`` labelled documents
    that satisfy ``training`` teach, those with the smallest hash of the id; all
    documents teach the letter model.  Null and empty texts have no evidence and get
    the lowest score; without labels every score is one half; rows of equal or null id
    are scored one by one; earlier columns of the added names are replaced.
    """
    documents = documents.drop("evidence", "score", "predicted")
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("label")).dropna().dropDuplicates(["_id"])
    if training is not None:
        known = known.withColumnRenamed("_id", "doc_id").where(training).withColumnRenamed("doc_id", "_id")
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(most_rows).checkpoint()
    taught = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    letters = learn_letters(documents)
    markers = learn_markers(taught, letters)

    def weigh(texts: pa.Array) -> pa.Array:
        found = evidence(texts, markers, letters)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * 3), pa.array(found.ravel()))

    weighed = documents.withColumn("evidence", F.arrow_udf(weigh, "array<double>")("text")).drop("text").checkpoint()
    rows = weighed.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("evidence", "label").toArrow()
    x = rows["evidence"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
    beta = fit_logistic(x, rows["label"].to_numpy())
    total = sum((F.element_at("evidence", j + 1) * float(b) for j, b in enumerate(beta[:-1])), F.lit(float(beta[-1])))
    scored = weighed.withColumn("score", 1 / (1 + F.exp(-total))).drop("evidence")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from two thirds of ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out(1, 3))
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", "predicted")
