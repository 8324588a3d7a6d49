"""Jobs that prepare features, train and compare classifiers, and score with the winner.

Models and reports are kept under the session's checkpoint folder, one
location per dataset folder, so scoring jobs load the saved winner instead of
refitting it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec, workspace
from hepalens.functions.labels import training_label
from hepalens.functions.splits import is_training
from hepalens.operators.model_runs import rank_candidates
from hepalens.operators.preview import preview
from hepalens.operators.ranking import calibration_bins as bin_calibration
from hepalens.operators.ranking import rank_sum_auc
from hepalens.operators.ranking import threshold_sweep as sweep_thresholds
from hepalens.operators.records import reject_incomplete
from hepalens.plans import model as M
from hepalens.sinks.files import export_csv, write_table
from hepalens.sources.csv_records import parse_uploaded_lines
from hepalens.sources.tables import read_table

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("train_accuracy", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("excluded_labels", T.LongType()),
    ]
)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lab_results")


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    return workspace.state_dir(spark, tables_dir, "lab_results", "models")


def prepare_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized ten-slot features of every record with an Age, fitted on all records.

    Writes the feature table (replacing an earlier one), saves the fitted
    preprocessing for scoring, and writes the dropped rows with their reason.
    """
    records = _records(spark, tables_dir)
    prep = M.fit_preprocessing(records)
    out = workspace.state_dir(spark, tables_dir, "lab_results", "features")
    M.save_model(prep, f"{out}/preprocessing")
    write_table(M.feature_table(prep.transform(records)), f"{out}/table")
    write_table(reject_incomplete(prep.stages[0].transform(records)), f"{out}/dropped")
    return spark.read.parquet(f"{out}/table")


def preview_training_features(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the feature table by record_id, to check a preparation run by eye."""
    table = f"{workspace.state_dir(spark, tables_dir, 'lab_results', 'features')}/table"
    if not workspace.path_exists(spark, f"{table}/_SUCCESS"):
        prepare_training_features(spark, tables_dir)
    return preview(spark.read.parquet(table), ["record_id", "Result"], n)


def fit_all(train: DataFrame, test: DataFrame, chosen: list[M.Candidate], key: str = "record_id") -> list[tuple[dict, PipelineModel]]:
    """Each candidate's accuracies on labelled ``train`` and ``test`` rows, and its model fitted on ``train``."""
    prep = M.fit_preprocessing(train)
    sample = M.fitting_rows(train, key=key)

    def fit_and_score(cand: M.Candidate) -> tuple[dict, PipelineModel]:
        model = M.fit_candidate(sample, cand.estimator, prep)
        found = M.split_accuracies(model, train, test)
        M.release(model)
        return {"position": cand.position, "model": cand.name, **found}, model

    try:
        # Candidates are independent; fitting them side by side keeps every
        # core busy while the lighter models finish early.
        with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
            return list(pool.map(fit_and_score, chosen))
    finally:
        sample.unpersist()


def _evaluate(spark: SparkSession, tables_dir: str, chosen: list[M.Candidate]) -> tuple[list[dict], dict]:
    records = _records(spark, tables_dir)
    excluded = records.filter(F.col("Result").isNull() | ~F.col("Result").isin(1, 2)).count()
    train, test = M.persisted_splits(records)
    try:
        results = fit_all(train, test, chosen)
    finally:
        train.unpersist()
        test.unpersist()
    rows = [{**r, "excluded_labels": excluded} for r, _ in results]
    fitted = {r["model"]: m for r, m in results}
    return rows, fitted


def _results_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(r[f.name] for f in RESULT_SCHEMA.fields) for r in rows], RESULT_SCHEMA
    )


def train_and_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit forest, logistic and tree candidates on one split; compare, flag, pick and save the winner.

    The winner is saved with its fitted preprocessing as
    ``best_model_<lower-cased name>`` and the comparison report is written
    next to it; both replace earlier ones.
    """
    rows, fitted = _evaluate(spark, tables_dir, M.candidates())
    return _save_winner(spark, rows, fitted, models_dir(spark, tables_dir)).select(
        "position", "model", "train_accuracy", "test_accuracy", "gap", "overfit", "is_best"
    )


def _save_winner(spark: SparkSession, rows: list[dict], fitted: dict[str, PipelineModel], root: str) -> DataFrame:
    """Compare candidates, and write the winner and the comparison report below ``root``; returns the report."""
    gap = F.col("train_accuracy") - F.col("test_accuracy")
    compared = rank_candidates(_results_frame(spark, rows)).select(
        "position",
        "model",
        "train_accuracy",
        "test_accuracy",
        gap.alias("gap"),
        (gap > F.lit(spec.OVERFIT_THRESHOLD)).alias("overfit"),
        "is_best",
        "n_train",
        "n_test",
        "excluded_labels",
    )
    winner = max(rows, key=lambda r: (r["test_accuracy"], -r["position"]))
    best_path = M.save_model(fitted[winner["model"]], f"{root}/{M.best_model_name(winner['model'])}")
    report = compared.withColumn("model_path", F.when(F.col("is_best"), F.lit(best_path)))
    write_table(report, f"{root}/comparison_report")
    export_csv(report, f"{root}/comparison_report_csv")
    return spark.read.parquet(f"{root}/comparison_report")


def exclusion_reason() -> Column:
    """Why a record can neither train nor test a model, null if it can."""
    return (
        F.when(F.col("Age").isNull(), F.lit("missing Age"))
        .when(F.col("Result").isNull(), F.lit("missing Result"))
        .when(~F.col("Result").isin(spec.RESULT_SICK, spec.RESULT_HEALTHY), F.lit("unknown Result"))
    )


def uploads_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where training from uploads keeps its model and tables, apart from those of ``models_dir``."""
    return workspace.state_dir(spark, tables_dir, "upload_lines", "upload_models")


def train_from_uploads(spark: SparkSession, tables_dir: str, chosen: list[M.Candidate] | None = None) -> DataFrame:
    """From uploaded CSV files to a saved classifier: read, clean, prepare, fit, compare and save the winner.

    Records need an Age and a Result of 1 or 2.  The others are counted by reason in
    ``excluded``, and the prepared records are written to ``features``; both tables lie
    next to the winner and replace earlier ones.  The split follows each line's
    place, ``<file_name>:<line_no>``, so a file can be uploaded again without moving lines
    between training and test.
    """
    place = F.concat("file_name", F.lit(":"), F.col("line_no").cast("string"))
    records = parse_uploaded_lines(read_table(spark, tables_dir, "upload_lines")).withColumn("place", place)
    judged = records.withColumn("reason", exclusion_reason())
    root = uploads_dir(spark, tables_dir)
    excluded = judged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    write_table(excluded, f"{root}/excluded")
    n_excluded = sum(r["n_rows"] for r in spark.read.parquet(f"{root}/excluded").collect())  # one row per reason

    used = judged.filter(F.col("reason").isNull()).select("place", *spec.RECORD_FIELDS)
    train, test = M.persisted_splits(used, key="place")
    try:
        results = fit_all(train, test, chosen or M.candidates(), key="place")
        # All candidates share the preprocessing fitted on the training rows.
        prep = PipelineModel(stages=results[0][1].stages[:-1])
        write_table(M.feature_table(prep.transform(train.unionByName(test)), key="place"), f"{root}/features")
    finally:
        train.unpersist()
        test.unpersist()
    rows = [{**r, "excluded_labels": n_excluded} for r, _ in results]
    report = _save_winner(spark, rows, {r["model"]: m for r, m in results}, root)
    return report.select(
        "position", "model", "n_train", "n_test", "train_accuracy", "test_accuracy", "gap", "overfit", "is_best"
    )


# Loaded pipelines by (path, modification time of its metadata): a large
# forest takes seconds to read back, and successive jobs score with the same one.
_LOADED: dict[tuple[str, int], object] = {}


def _load_cached(spark: SparkSession, path: str):
    stamp = workspace.modification_time(spark, f"{path}/metadata")
    key = (path, stamp)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = M.load_model(path)
    return _LOADED[key]


def saved_winner(spark: SparkSession, tables_dir: str):
    """The saved winning pipeline; trains and compares first when none is saved yet."""
    report = f"{models_dir(spark, tables_dir)}/comparison_report"
    if not workspace.path_exists(spark, f"{report}/_SUCCESS"):
        train_and_compare_models(spark, tables_dir)
    path = spark.read.parquet(report).filter("is_best").select("model_path").first()[0]
    return _load_cached(spark, path)


def _single_candidate(spark: SparkSession, tables_dir: str, position: int) -> DataFrame:
    cand = M.candidates()[position]
    rows, fitted = _evaluate(spark, tables_dir, [cand])
    M.save_model(fitted[cand.name], f"{models_dir(spark, tables_dir)}/candidate_{cand.name.lower()}")
    return _results_frame(spark, rows).select("n_train", "n_test", "train_accuracy", "test_accuracy")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest candidate (100 trees, depth 30) and report its accuracies."""
    return _single_candidate(spark, tables_dir, 0)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unregularized logistic candidate and report its accuracies."""
    return _single_candidate(spark, tables_dir, 1)


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the single-tree candidate (depth 30) and report its accuracies."""
    return _single_candidate(spark, tables_dir, 2)


def score_record_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every record with the saved winner and its training-time preprocessing.

    Rows without an Age are not scored; they are written with their reason
    next to the scored table.
    """
    model = saved_winner(spark, tables_dir)
    records = _records(spark, tables_dir)
    out = workspace.output_dir(spark, tables_dir, "scored_records")
    write_table(reject_incomplete(model.stages[0].transform(records)), f"{out}/unscored")
    return M.score(records, model)


def heldout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out records with the winner's sick-class probability (``score``), prediction and ``label`` (null if unknown).

    Several reports look at the same records.  They are scored for the first one and
    stored next to the winner, under its time of saving, so another winner scores anew.
    """
    model = saved_winner(spark, tables_dir)
    root = models_dir(spark, tables_dir)
    stamp = workspace.modification_time(spark, f"{root}/comparison_report/_SUCCESS")
    path = f"{root}/heldout_scores/{stamp}"
    if not workspace.path_exists(spark, f"{path}/_SUCCESS"):
        held_out = _records(spark, tables_dir).filter(~is_training("record_id")).withColumn(M.LABEL, training_label("Result"))
        write_table(M.sick_probability(held_out, model, keep=["record_id", "Age", "Gender", M.LABEL, "prediction"]), path)
    return spark.read.parquet(path)


def _labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heldout_scores(spark, tables_dir).filter(F.col(M.LABEL).isNotNull()).select(M.LABEL, "score")


def heldout_cohort_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among held-out records aged 17 to 74 and 'Male' or 'Female', flagged count and rate per gender."""
    held_out = heldout_scores(spark, tables_dir)
    cohort = held_out.filter(F.col("Age").between(17, 74) & F.col("Gender").isin("Male", "Female"))
    per_gender = cohort.groupBy("Gender").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("prediction") == F.lit(1.0)).alias("flagged_cases"),
    )
    return per_gender.withColumn(
        "flag_rate", F.lit(100.0) * F.col("flagged_cases").cast("double") / F.col("total_cases")
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the winner's sick-class probability at thresholds 0 to 1 by 0.05, held-out records."""
    return sweep_thresholds(_labelled_scores(spark, tables_dir), score_col="score", label_col=M.LABEL)


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed sick share per tenth of the winner's sick-class probability on held-out records."""
    return bin_calibration(_labelled_scores(spark, tables_dir), score_col="score", label_col=M.LABEL)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the winner's sick-class probability on held-out records."""
    return rank_sum_auc(_labelled_scores(spark, tables_dir), score_col="score", label_col=M.LABEL)
