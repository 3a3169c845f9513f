"""Chained-regression imputation of numeric columns.

Missing values (null or NaN) start at their column mean.  Then, round after
round, each column with missing values (fewest missing first) is regressed by
ordinary least squares on all other columns over the rows where it is
observed, and its missing entries are replaced by the predictions.  Rounds
stop after ``max_iter`` or when the largest change of any filled value falls
below ``tol`` times the largest observed magnitude.

The fitted state is small: column means and the list of coefficient vectors
in the order they were fitted.  Tasks replay that list on their own rows, so
each regression is a single Spark job whose tasks emit one ``(d+1)²`` Gram
matrix each; nothing row-sized is materialised between steps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.functions.columns import present


@dataclass
class ImputeModel:
    columns: list[str]
    means: np.ndarray
    steps: list[tuple[int, np.ndarray]] = field(default_factory=list)
    rounds: int = 0

    def fill(self, x: np.ndarray, n_steps: int | None = None) -> np.ndarray:
        """Impute a row block (NaN = missing) by replaying the fitted steps."""
        miss = np.isnan(x)
        out = np.where(miss, self.means[None, :], x)
        d = x.shape[1]
        for j, beta in self.steps[: len(self.steps) if n_steps is None else n_steps]:
            rows = miss[:, j]
            if rows.any():
                others = [k for k in range(d) if k != j]
                out[rows, j] = beta[0] + out[np.ix_(rows, others)] @ beta[1:]
        return out


def _matrix(df_block: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return df_block[cols].to_numpy(dtype="float64", na_value=np.nan)


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.when(present(df, c), F.col(f"`{c}`").cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])


def fit_iterative_imputer(df: DataFrame, columns: list[str], max_iter: int = 10, tol: float = 1e-3) -> ImputeModel:
    cols = list(columns)
    d = len(cols)
    vals = _values(df, cols)
    vcols = [f"v{i}" for i in range(d)]
    stats = vals.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(vcols)],
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(vcols)],
        F.greatest(*[F.max(F.abs(c)) for c in vcols]).alias("scale"),
    ).collect()[0]
    means = np.array([stats[f"m{i}"] if stats[f"m{i}"] is not None else 0.0 for i in range(d)])
    n_missing = [stats[f"n{i}"] for i in range(d)]
    order = sorted((n, i) for i, n in enumerate(n_missing) if n > 0)
    model = ImputeModel(cols, means)
    if not order:
        return model
    bound = tol * (stats["scale"] or 0.0)

    def gram(target: int, snapshot: ImputeModel):
        def job(batches):
            a_sum = np.zeros((d, d)); b_sum = np.zeros(d); seen = False
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = _matrix(pdf, vcols)
                filled = snapshot.fill(x)
                rows = ~np.isnan(x[:, target])
                others = [k for k in range(d) if k != target]
                a = np.hstack([np.ones((rows.sum(), 1)), filled[np.ix_(rows, others)]])
                a_sum += a.T @ a
                b_sum += a.T @ filled[rows, target]
                seen = True
            if seen:
                yield pd.DataFrame({"a": [a_sum.ravel().tolist()], "b": [b_sum.tolist()]})

        rows = vals.mapInPandas(job, "a array<double>, b array<double>").collect()
        a = sum(np.asarray(r["a"]) for r in rows).reshape(d, d)
        b = sum(np.asarray(r["b"]) for r in rows)
        return np.linalg.lstsq(a, b, rcond=None)[0]

    def largest_change(before: int, after: int, snapshot: ImputeModel) -> float:
        def job(batches):
            worst = 0.0
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = _matrix(pdf, vcols)
                miss = np.isnan(x)
                if miss.any():
                    diff = np.abs(snapshot.fill(x, after) - snapshot.fill(x, before))[miss]
                    worst = max(worst, float(diff.max()))
            yield pd.DataFrame({"w": [worst]})

        return max([r["w"] for r in vals.mapInPandas(job, "w double").collect()] + [0.0])

    for _ in range(max_iter):
        start = len(model.steps)
        for _, j in order:
            beta = gram(j, ImputeModel(cols, means, list(model.steps)))
            model.steps.append((j, beta))
        model.rounds += 1
        # Change against the previous round (the mean fill before the first).
        snapshot = ImputeModel(cols, means, list(model.steps))
        if largest_change(start, len(model.steps), snapshot) < bound:
            break
    return model


def apply_imputer(df: DataFrame, model: ImputeModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's columns as doubles, missing values filled."""
    cols = model.columns
    d = len(cols)
    sel = df.select(*keep, *[F.when(present(df, c), F.col(f"`{c}`").cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    out_schema = T.StructType(
        [f for f in sel.schema.fields if f.name in keep] + [T.StructField(c, T.DoubleType()) for c in cols]
    )
    vcols = [f"v{i}" for i in range(d)]

    def job(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            filled = model.fill(_matrix(pdf, vcols))
            out = pdf[keep].copy()
            for i, c in enumerate(cols):
                out[c] = filled[:, i]
            yield out

    return sel.mapInPandas(job, out_schema)
