"""Predict the risk of installation failure from hardware features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    log2,
    transform,
    when,
)

from fleetlens.functions.arrays import items, sorted_set
from fleetlens.functions.scalars import lookup, or_default
from fleetlens.operators.lookups import select_with_key
from fleetlens.sources.staging import stage

LABELS = {"error": 1, "ready": 0}
# Labelled nodes whose id is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 2**14
# L2 regularization strength, as the precision of a Gaussian prior: a feature needs about 50 nodes to have an effect.
PRIOR_PRECISION = 10.0


def extract_hardware_features() -> Column:
    """Encode a node's hardware as feature tokens such as ``disk=QD-410``, excluding serial numbers and addresses."""

    def to_log2_bucket(size: Column) -> Column:
        return F.round(log2(size))

    def tokenize_array(name: str, values: Column) -> Column:
        return transform(
            sorted_set(values), lambda value: concat_ws("=", lit(name), value)
        )

    def tokenize_scalar(name: str, value: Column) -> Column:
        return array(concat_ws("=", lit(name), value))

    return concat(
        tokenize_scalar("maker", col("meta.system.manufacturer")),
        tokenize_scalar("threads", col("meta.cpu.total")),
        tokenize_scalar("memory", to_log2_bucket(col("meta.memory.total"))),
        tokenize_scalar("disks", F.size(items("meta.disks"))),
        tokenize_scalar("nics", F.size(items("meta.interfaces"))),
        tokenize_array("cpu", col("meta.cpu.spec.model")),
        tokenize_array("module", col("meta.memory.devices.type")),
        tokenize_array("disk", col("meta.disks.model")),
    )


def build_examples(nodes: DataFrame) -> DataFrame:
    """Return each node's feature tokens (``traits``), ``label`` (null until installation ends) and ``split``."""
    label = lookup(LABELS, "status")
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return select_with_key(
        nodes,
        "node_id",
        label.alias("label"),
        split.alias("split"),
        extract_hardware_features().alias("traits"),
    )


def fit_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split. Duplicates are common, so they become one weighted row."""
    weighted_examples = (
        examples.where("split = 'train'")
        .groupBy("traits", "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    # One pseudo-observation of weight 0.5 per class keeps the fit defined when either or both classes are missing.
    # Their features differ to avoid a zero initial gradient, on which the solver's line search would not terminate.
    pseudo_observations = weighted_examples.sparkSession.range(
        2, numPartitions=1
    ).selectExpr(
        "array('imagined=' || id) AS traits", "int(id) AS label", "0.5D AS weight"
    )
    training_data = stage(weighted_examples.unionByName(pseudo_observations))
    total_weight = training_data.agg(F.sum("weight")).first()[0]
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(training_data)


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each node's predicted failure probability as ``risk``."""
    return model.transform(examples).select(
        "node_id", "label", "split", vector_to_array("probability")[1].alias("risk")
    )


def compute_holdout_metrics(scores: DataFrame) -> DataFrame:
    """Return one row with the test split's size, failure count, ROC AUC and Brier score."""
    # Rounding scores to five decimals caps the ROC curve at 100,001 points regardless of fleet size.
    score_bins = (
        scores.where("split = 'test'")
        .groupBy(F.round("risk", 5).alias("risk"))
        .agg(
            F.sum("label").alias("failed"),
            expr("sum(1 - label) AS passed"),
            expr("sum(pow(risk - label, 2)) AS loss"),
        )
    )
    lower_risk_window = Window.orderBy("risk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return score_bins.withColumn(
        "passed_below", or_default(F.sum("passed").over(lower_risk_window), 0)
    ).selectExpr(
        "coalesce(sum(failed + passed), 0) AS nodes",
        "coalesce(sum(failed), 0) AS failures",
        "try_divide(sum(failed * (passed_below + passed / 2)), double(sum(failed)) * sum(passed)) AS roc_auc",
        "sum(loss) / sum(failed + passed) AS brier_score",
    )
