"""Classifiers for the probability that a crash had casualties or was a mechanical failure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.operators.columns import union_by_name
from zonelake.workspace import materialize

CRASH_FEATURES = (
    "crash_kind",
    "weather",
    "lanes",
    "road_shape",
    "land_use",
    "day_phase",
    "vehicles",
)
NUM_HASH_FEATURES = 2**14
# Regularisation strength in records: a category needs about this many to outweigh the prior.
PRIOR_RECORDS = 2


@dataclass(frozen=True)
class HashedLogisticModel:
    """Logistic regression of a boolean ``outcome`` on categorical ``inputs``.

    Features are hashed, so no vocabulary is needed and null or unseen categories contribute
    nothing to the prediction.
    """

    outcome: str
    inputs: Sequence[str]

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to ``path``.

        Identical examples are first aggregated into weighted rows, so each iteration scans only
        the distinct feature combinations rather than the full dataset.
        """
        label = F.col(self.outcome).cast("double").alias("label")
        weighted_df = examples.groupBy(*self.inputs, label).agg(
            F.count("*").alias("weight")
        )
        # Add one all-null example per class so the fit is defined even if a class is missing.
        dummy_df = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
        )
        training_df = materialize(union_by_name([weighted_df, dummy_df]), "training")
        reg_param = PRIOR_RECORDS / training_df.agg(F.sum("weight")).first()[0]
        feature_cols = list(self.inputs)
        hasher = FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            numFeatures=NUM_HASH_FEATURES,
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        Pipeline(stages=[hasher, regression]).fit(training_df).save(path)

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add the positive-class ``probability`` predicted by the model saved at ``path``."""
        scored_df = PipelineModel.load(path).transform(df)
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )


INJURY_MODEL = HashedLogisticModel("has_victims", (*CRASH_FEATURES, "cause"))
MECHANICAL_FAILURE_MODEL = HashedLogisticModel(
    "mechanical", (*CRASH_FEATURES, "outcome")
)


def build_injury_examples(records: DataFrame) -> DataFrame:
    """Return records with valid victim counts, labelled by whether anyone was injured or killed."""
    facts_df = facts.parse_facts_with_victims(
        records, "record_id", "accident_date", *INJURY_MODEL.inputs
    )
    return facts_df.withColumn("has_victims", F.col("victims") > 0)


def build_cause_examples(records: DataFrame) -> DataFrame:
    """Label all records by whether the cause is mechanical, or null if the cause is missing."""
    columns = (
        "record_id",
        "accident_date",
        "cause",
        "mechanical",
        *MECHANICAL_FAILURE_MODEL.inputs,
    )
    facts_df = facts.parse_facts(records, *columns)
    return facts_df.withColumn(
        "mechanical", F.when(F.col("cause").isNotNull(), F.col("mechanical"))
    )
