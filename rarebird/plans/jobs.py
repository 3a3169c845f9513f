"""End-to-end jobs: ingest, feature engineering, training, scoring, final model.

Every job writes its tables and models under a fresh folder of the shared
work area (``spark.checkpoint.dir``) or under paths the caller passes, and
returns a DataFrame read back from what it wrote or a small report.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.functions.columns import LABEL
from rarebird.operators import metrics as M
from rarebird.operators import resample as RS
from rarebird.operators import sampling as S
from rarebird.operators import trees as TR
from rarebird.operators.features import encode, feature_pipeline, unique_names
from rarebird.plans.training import BOOST_DEPTHWISE, EXCLUDE, FINAL_BOOST
from rarebird.session import work_path
from rarebird.sources.landing import parse_landing
from rarebird.sources.tables import APPLICATIONS, ID, LANDING, applications, read_table

log = logging.getLogger(__name__)
SEED = 42


# -------------------------------------------------------------------- ingest


def landing_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """Column names and types of delivered files: the applications' minus ``loaded_at``."""
    apps = read_table(spark, data_dir, APPLICATIONS).schema
    return T.StructType([f for f in apps.fields if f.name != "loaded_at"])


def ingest_csv_lines(
    lines: DataFrame, schema: T.StructType, output_path: str, quarantine_path: str,
    sample_path: str | None = None, sample_frac: float = 0.10, label: str = LABEL,
) -> DataFrame:
    """Parse landing lines, write accepted rows (replacing), quarantine and an optional stratified sample."""
    if sample_path and label not in schema.fieldNames():
        raise ValueError(f"{label} column missing: cannot draw a stratified sample")
    accepted, quarantine = parse_landing(lines, schema)
    accepted.write.mode("overwrite").parquet(output_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = lines.sparkSession
    written = spark.read.parquet(output_path)
    if sample_path:
        key = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        S.stratified_sample(written, key, label, sample_frac, SEED).write.mode("overwrite").parquet(sample_path)
    return written


def ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing lines: typed rows to Parquet, bad lines quarantined, 10% sample."""
    base = work_path(spark, "ingest")
    return ingest_csv_lines(
        read_table(spark, data_dir, LANDING), landing_schema(spark, data_dir),
        f"{base}/applications", f"{base}/quarantine", f"{base}/sample_10pct",
    )


# ------------------------------------------------------- feature engineering


def feature_engineering(
    df: DataFrame, output_path: str, model_path: str, exclude=EXCLUDE, label: str = LABEL, scaler: str = "minmax",
) -> tuple[DataFrame, PipelineModel]:
    """Fit the encoder/scaler on ``df``, write ``(id, label, features)``, save the transform."""
    pipeline = feature_pipeline(df, exclude, label, scaler)
    model = pipeline.fit(df)
    encode(model, df, [ID, label]).write.mode("overwrite").parquet(output_path)
    model.write().overwrite().save(model_path)
    return df.sparkSession.read.parquet(output_path), model


def feature_engineering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all applications: label plus feature vector per application, transform saved."""
    base = work_path(spark, "features")
    rows, _ = feature_engineering(applications(spark, data_dir, materialize=True), f"{base}/rows", f"{base}/transform")
    return rows.select(ID, F.col(LABEL).cast("int"), "features")


# ------------------------------------------------------------------ training


def _filled_points(df: DataFrame) -> DataFrame:
    # Missing features count as 0, in distances and in every model fitted on them.
    return df.withColumn("features", F.transform("features", lambda x: F.when(F.isnan(x), F.lit(0.0)).otherwise(x)))


def boosting_report(model: TR.Ensemble, rows: DataFrame) -> DataFrame:
    """Quality of ``model`` on ``rows`` (score > 0.5): counts, rates, AUC, AP, tree count."""
    scored = TR.score_ensembles(rows.select(ID, LABEL, "features"), {0: model}, keep=[ID, LABEL])
    scored = scored.withColumn("prediction", M.flag(F.col("score"))).checkpoint(eager=True)
    conf = M.with_rates(M.confusion(scored, [], LABEL)).collect()[0]
    auc = M.roc_auc(scored, []).collect()[0]["roc_auc"]
    ap = M.average_precision(scored, []).collect()[0]["average_precision"]
    metrics = [
        ("tn", conf["tn"]), ("fp", conf["fp"]), ("fn", conf["fn"]), ("tp", conf["tp"]),
        ("precision", conf["precision"]), ("recall", conf["recall"]), ("f1", conf["f1"]),
        ("roc_auc", auc), ("average_precision", ap), ("n_trees", len(model.trees)),
    ]
    spark = rows.sparkSession
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in metrics], "metric string, value double")


def train_boosting(
    encoded_rows: DataFrame, model_out: str, sample_frac: float = 0.3, ratio: float = 0.3, seed: int = SEED,
    init: TR.Ensemble | None = None, params: TR.BoostParams = BOOST_DEPTHWISE,
) -> tuple[TR.Ensemble, DataFrame]:
    """Sample, rebalance with ADASYN, fit (or continue) boosting, save; report on the sampled real rows."""
    sample = S.sample_rows(encoded_rows, ID, sample_frac, seed, purpose=f"train_sample_{seed}")
    sample = _filled_points(sample).checkpoint(eager=True)
    before = S.class_counts(sample, LABEL)
    resampled = RS.adasyn(sample.select(ID, LABEL, "features"), ID, LABEL, ratio=ratio, k=5, seed=seed)
    resampled = resampled.select(F.col("row_id").alias(ID), LABEL, "features").checkpoint(eager=True)
    log.info("class counts before %s after %s", before, S.class_counts(resampled, LABEL))
    model = TR.fit_boosted(resampled, params, init={0: init} if init is not None else None)[0]
    TR.save_ensemble(encoded_rows.sparkSession, model, model_out)
    return model, boosting_report(model, sample)


def train_boosting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """30% sample, ADASYN to 0.3, 100 depth-3 boosted trees; report and save the model."""
    base = work_path(spark, "train")
    rows, _ = feature_engineering(applications(spark, data_dir, materialize=True), f"{base}/rows", f"{base}/transform")
    _, report = train_boosting(rows, f"{base}/model")
    return report


def continue_boosting(encoded_rows: DataFrame, model_in: str, model_out: str, seed: int) -> DataFrame:
    """Load a saved booster and add 100 trees fitted on a fresh resampled sample."""
    loaded = TR.load_ensemble(encoded_rows.sparkSession, model_in)
    _, report = train_boosting(encoded_rows, model_out, seed=seed, init=loaded)
    return report


def continue_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a booster, reload it and extend it by 100 trees on a new sample."""
    base = work_path(spark, "continue")
    rows, _ = feature_engineering(applications(spark, data_dir, materialize=True), f"{base}/rows", f"{base}/transform")
    train_boosting(rows, f"{base}/model_first")
    return continue_boosting(rows, f"{base}/model_first", f"{base}/model_extended", seed=SEED + 1)


# ------------------------------------------------------------------- scoring


def score_applications(
    new_rows: DataFrame, transform_path: str, model_path: str, keep: list[str] | None = None
) -> DataFrame:
    """Apply a saved transform and booster: ``score`` and ``prediction`` (score > 0.5)."""
    spark = new_rows.sparkSession
    try:
        transform = PipelineModel.load(transform_path)
    except Exception as exc:  # the reader raises for a missing path
        raise ValueError(f"no saved feature transform at {transform_path}: {exc}") from exc
    model = TR.load_ensemble(spark, model_path)
    keep = keep or [ID]
    enc = _filled_points(encode(transform, new_rows, keep))
    scored = TR.score_ensembles(enc, {0: model}, keep=keep)
    return scored.withColumn("prediction", M.flag(F.col("score")))


def landing_scorer(spark: SparkSession, transform_path: str, model_path: str):
    """Load the transform and booster once; return ``rows -> (id, score, prediction)``."""
    try:
        transform = PipelineModel.load(transform_path)
    except Exception as exc:  # the reader raises for a missing path
        raise ValueError(f"no saved feature transform at {transform_path}: {exc}") from exc
    model = TR.load_ensemble(spark, model_path)

    def score(rows: DataFrame) -> DataFrame:
        enc = _filled_points(encode(transform, rows, [ID]))
        out = TR.score_ensembles(enc, {0: model}, keep=[ID])
        return out.withColumn("prediction", M.flag(F.col("score"))).select(ID, "score", "prediction")

    return score


def score_new_applications_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly delivered applications with the saved transform and booster."""
    base = work_path(spark, "score")
    rows, _ = feature_engineering(applications(spark, data_dir, materialize=True), f"{base}/rows", f"{base}/transform")
    train_boosting(rows, f"{base}/model")
    accepted, _ = parse_landing(read_table(spark, data_dir, LANDING), landing_schema(spark, data_dir))
    new = accepted.dropDuplicates([ID])
    return score_applications(new, f"{base}/transform", f"{base}/model").select(ID, "score", "prediction")


# --------------------------------------------------------------- final model


def final_model(
    apps: DataFrame, model_out: str, export_path: str, constant_cols=("device_fraud_count",),
) -> DataFrame:
    """NearMiss 0.1 → stratified 25% hold-out → SMOTE-NC on train → boosted trees → 5%-FPR report.

    Strings become 0/1 indicators and numerics stay unscaled.  The test part
    is never resampled; its features (no label, no id) are exported.
    """
    from rarebird.functions.columns import feature_categorical_columns
    from rarebird.operators.profile import distinct_counts

    spark = apps.sparkSession
    cats = feature_categorical_columns(apps)
    base = apps.drop(*constant_cols, "user_agent", "submitted_at", "loaded_at", "branch_id")
    # Positional internal names: indicator names such as source_INTERNET and
    # source_internet differ only in case, which Spark resolves as one name.
    from rarebird.operators.features import indicator_exprs, sorted_levels

    numeric = [c for c in base.columns if c not in (ID, LABEL, *cats)]
    indicators = indicator_exprs(sorted_levels(base, cats))
    names = numeric + [n for n, _ in indicators]
    exprs = [F.col(f"`{c}`").cast("double") for c in numeric] + [e.cast("double") for _, e in indicators]
    wide = base.select(ID, LABEL, *[e.alias(f"_f{i}") for i, e in enumerate(exprs)]).checkpoint(eager=True)
    feats = [f"_f{i}" for i in range(len(exprs))]
    points = wide.select(ID, LABEL, F.array(*[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))
                                             for c in feats]).alias("features")).checkpoint(eager=True)
    kept = RS.near_miss(points, ID, LABEL, ratio=0.1, k=3).select(ID)
    reduced = points.join(kept, ID, "left_semi").checkpoint(eager=True)
    split = S.stratified_split(reduced, ID, LABEL, 0.25, SEED).checkpoint(eager=True)
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    # Nominal: columns with 2 to 9 distinct values on the training part.
    wtrain = wide.join(train.select(ID), ID, "left_semi")
    dc = {r["column_name"]: r["distinct_values"] for r in distinct_counts(wtrain, feats).collect()}
    nominal = [c for c in feats if 2 <= dc[c] <= 9]
    continuous = [c for c in feats if c not in nominal]
    mixed = wtrain.select(
        ID, LABEL, F.array(*[F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(0.0)), F.lit(0.0))
                             for c in continuous]).alias("features"),
        *[F.col(f"`{c}`").cast("string").alias(f"n{i}") for i, c in enumerate(nominal)],
    ).checkpoint(eager=True)
    nom_names = [f"n{i}" for i in range(len(nominal))]
    over = RS.smote_nc(mixed, ID, LABEL, continuous, nom_names, k=5, seed=SEED)
    # Back to the column order of ``feats``: continuous from the array, nominal cast back.
    pos_c = {c: i for i, c in enumerate(continuous)}
    pos_n = {c: i for i, c in enumerate(nominal)}
    train_rows = over.select(
        F.col("row_id").alias(ID), LABEL,
        F.array(*[F.col("features")[pos_c[c]] if c in pos_c else F.col(f"n{pos_n[c]}").cast("double")
                  for c in feats]).alias("features"),
    ).checkpoint(eager=True)
    model = TR.fit_boosted(train_rows, FINAL_BOOST)[0]
    TR.save_ensemble(spark, model, model_out)
    export = unique_names(names)
    wide.join(test.select(ID), ID, "left_semi").select(*[F.col(c).alias(n) for c, n in zip(feats, export)]).write.mode(
        "overwrite").parquet(export_path)
    scored = TR.score_ensembles(test, {0: model}, keep=[ID, LABEL]).checkpoint(eager=True)
    points_roc = M.roc_points(scored, [], LABEL)
    chosen = M.threshold_at_fpr(points_roc, [], 0.05).collect()[0]
    thr = chosen["threshold"]
    flagged = scored.withColumn("prediction", M.flag(F.col("score"), F.lit(thr)))
    conf = M.confusion(flagged, [], LABEL).collect()[0]
    default = M.with_rates(M.confusion(scored.withColumn("prediction", M.flag(F.col("score"))), [], LABEL)).collect()[0]
    auc = M.roc_auc(scored, []).collect()[0]["roc_auc"]
    recall = conf["tp"] / (conf["tp"] + conf["fn"]) if conf["tp"] + conf["fn"] else 0.0
    fpr = conf["fp"] / (conf["fp"] + conf["tn"]) if conf["fp"] + conf["tn"] else 0.0
    row = (thr, conf["tp"], conf["fp"], conf["fn"], conf["tn"], recall, fpr, auc, default["recall"])
    return spark.createDataFrame(
        [row],
        "threshold double, tp bigint, fp bigint, fn bigint, tn bigint, recall double, fpr double, "
        "roc_auc double, default_recall double",
    )


def final_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final fraud model (NearMiss, hold-out, SMOTE-NC, boosted trees) at 5% FPR on its hold-out."""
    base = work_path(spark, "final")
    return final_model(applications(spark, data_dir, materialize=True), f"{base}/model", f"{base}/x_test")

