"""Feature preparation, candidate classifiers, evaluation, and saving the winner.

Preprocessing is a chain of MLlib stages, so the statistics fitted on the
training rows travel with the classifier in one ``PipelineModel``:

1. ``Imputer`` fills null and NaN lab values with the training means; integer
   columns get the mean truncated toward zero, as Spark casts it.
2. ``SQLTransformer`` encodes gender: exactly 'Female' → 0, anything else → 1.
3. ``VectorAssembler`` builds the ten slots and skips rows without an Age.
4. ``StandardScaler`` centres and scales every slot by its mean and sample
   standard deviation (a constant slot becomes 0).

The saved pipeline scores tables and streams alike without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import labels as L
from hepalens.functions import splits as S
from hepalens.plans.forest import Forest, ForestModel

RAW_FEATURES = "features_raw"
FEATURES = "features"
LABEL = "label"


def preprocessing_stages(features_col: str = FEATURES) -> list:
    """The four preprocessing stages, unfitted."""
    gender_sql = (
        f"SELECT *, CASE WHEN Gender = '{spec.GENDER_ZERO}' THEN 0.0D ELSE 1.0D END "
        f"AS {spec.GENDER_FLAG} FROM __THIS__"
    )
    return [
        Imputer(inputCols=spec.LAB_COLUMNS, outputCols=spec.LAB_COLUMNS, strategy="mean"),
        SQLTransformer(statement=gender_sql),
        VectorAssembler(inputCols=spec.FEATURE_SLOTS, outputCol=RAW_FEATURES, handleInvalid="skip"),
        StandardScaler(inputCol=RAW_FEATURES, outputCol=features_col, withMean=True, withStd=True),
    ]


def fit_preprocessing(records: DataFrame) -> PipelineModel:
    """Fit the preprocessing stages on ``records`` (all its rows count toward the fill values)."""
    return Pipeline(stages=preprocessing_stages()).fit(records)


def feature_table(prepared: DataFrame, key: str = "record_id") -> DataFrame:
    """record_id, the ten standardized slots as an array of doubles, and the raw Result."""
    return prepared.select(key, vector_to_array(F.col(FEATURES)).alias("features"), "Result")


def labelled(records: DataFrame) -> DataFrame:
    """Rows with Result 1 or 2 and a 0/1 ``label``; every other Result is excluded."""
    return records.withColumn(LABEL, L.training_label("Result")).filter(F.col(LABEL).isNotNull())


def split(records: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Training and test rows by the md5 bucket of the key (independent of partitioning)."""
    train = records.filter(S.is_training(key))
    test = records.filter(~S.is_training(key))
    return train, test


#: The fewest partitions that fitting rows are dealt over, and the rows of each where there are more.
FIT_PARTITIONS = 16
PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class Candidate:
    position: int
    name: str
    estimator: object


def candidates(
    forest_trees: int = 100,
    forest_depth: int = 30,
    tree_depth: int = 30,
    logistic_iterations: int = 100,
    seed: int = 42,
) -> list[Candidate]:
    """The three candidates in the order they are listed and compared."""
    return [
        Candidate(0, "RandomForest", random_forest(forest_trees, forest_depth, seed)),
        Candidate(1, "LogisticRegression", logistic(logistic_iterations)),
        Candidate(2, "DecisionTree", decision_tree(tree_depth, seed)),
    ]


def random_forest(trees: int = 100, depth: int = 30, seed: int = 42) -> Forest:
    """Gini forest, 32 bins, bootstrap samples, automatic feature subsets."""
    return Forest(FEATURES, LABEL, trees, depth, seed)


def logistic(iterations: int = 100) -> LogisticRegression:
    """Binary logistic regression with an intercept, no regularization, threshold 0.5."""
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        maxIter=iterations,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        threshold=0.5,
        family="binomial",
    )


def decision_tree(depth: int = 30, seed: int = 42) -> Forest:
    """One Gini tree with 32 bins."""
    return Forest(FEATURES, LABEL, 1, depth, seed, bootstrap=False)


def fit_candidate(rows: DataFrame, estimator, prep: PipelineModel | None = None) -> PipelineModel:
    """Preprocessing, then the classifier fitted on ``rows``, as one model.

    ``prep`` is preprocessing that is fitted already.
    """
    prep = prep or fit_preprocessing(rows)
    return PipelineModel(stages=[*prep.stages, estimator.fit(prep.transform(rows))])


def release(model: PipelineModel) -> None:
    """Free the memory that scoring with a forest took; no result of ``model`` may be pending."""
    for stage in model.stages:
        if isinstance(stage, ForestModel):
            stage.release()


def split_accuracies(model: PipelineModel, train: DataFrame, test: DataFrame) -> dict:
    """Rows used and share predicted correctly, per split, in one scoring pass."""
    tagged = train.withColumn("_split", F.lit("train")).unionByName(test.withColumn("_split", F.lit("test")))
    scored = model.transform(tagged)
    correct = (F.col("prediction") == F.col(LABEL)).cast("double")
    row = scored.agg(
        F.count_if(F.col("_split") == "train").alias("n_train"),
        F.count_if(F.col("_split") == "test").alias("n_test"),
        F.avg(F.when(F.col("_split") == "train", correct)).alias("train_accuracy"),
        F.avg(F.when(F.col("_split") == "test", correct)).alias("test_accuracy"),
    ).first()
    return row.asDict()


def fitting_rows(train: DataFrame, most: int | None = None, key: str = "record_id") -> DataFrame:
    """The training rows, kept for repeated fits; with ``most``, about so many of them, chosen by a hash of ``key``.

    Rows are dealt and ordered by their key, so sums over them do not depend on files or cores.
    """
    n = train.count()
    if most is not None:
        steps = 1_000_000
        train = train.filter(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(steps)) < F.lit(most / max(n, 1) * steps))
    dealt = train.repartition(max(FIT_PARTITIONS, n // PARTITION_ROWS), key).sortWithinPartitions(key)
    return dealt.persist(StorageLevel.MEMORY_AND_DISK)


def persisted_splits(records: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Labelled training and test rows, kept in memory and on disk for repeated fits.

    Lost blocks are recomputed from the table scan, so an executor loss only
    costs recomputation.
    """
    # Iterative fits aggregate over the cached rows once per tree level; a
    # table stored in few files would leave all but a few cores idle.
    train, test = split(labelled(spread(records)), key)
    return train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)


def spread(records: DataFrame) -> DataFrame:
    """Records over at least one partition per core, for per-row work that costs far more than a shuffle."""
    if records.isStreaming:
        return records
    slots = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(slots) if records.rdd.getNumPartitions() < slots else records


def score(records: DataFrame, model: PipelineModel, keep: list[str] | None = None) -> DataFrame:
    """Score records: filled record fields, prediction and diagnosis (1 is sick).

    Rows without an Age are skipped by the model.  Tree ensembles are costly
    per row, so inputs stored in few files are spread over all cores first.
    """
    keep = keep if keep is not None else ["record_id"]
    scored = model.transform(spread(records))
    return scored.select(
        *keep,
        *spec.RECORD_FIELDS,
        F.col("prediction").cast("double").alias("prediction"),
        L.diagnosis_of("prediction").alias("diagnosis"),
    )


def sick_probability(records: DataFrame, model: PipelineModel, keep: list[str]) -> DataFrame:
    """Model's probability of label 1 next to the kept columns."""
    scored = model.transform(spread(records))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def best_model_name(model_name: str) -> str:
    return f"best_model_{model_name.lower()}"
