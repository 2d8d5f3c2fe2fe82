"""Predict, at the start of an attempt, the risk that it will not be completed.

A logistic regression combines target encodings of the student, exam and teacher with the exam's
length and the time left until its deadline. The encodings are stored in a DataFrame, so only
about a dozen coefficients need to be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.times import whole_seconds_between
from gradelake.operators.frames import union_all
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.schemas import DOUBLE, LONG, STRING, struct_of
from gradelake.scratch import materialize
from gradelake.session import run_concurrently

# Smoothing weight per target-encoded column, as a pseudo-count of attempts at the global mean.
_PRIOR_ATTEMPTS = {"student_id": 4, "test_id": 15, "teacher_id": 50}
_FOLDS = 5
_REG_PARAM = 0.01
_TARGET_ENCODING_SCHEMA = struct_of(party=STRING, id=LONG, excess=DOUBLE)
_FEATURES = (
    *(f"coalesce({entity_col}_excess, 0)" for entity_col in _PRIOR_ATTEMPTS),
    "coalesce(ln(1 + greatest(total_questions, 0)), 0)",
    "total_questions IS NULL",
    "(seconds_left < 900) IS TRUE",
    "(seconds_left < 3600) IS TRUE",
    "(seconds_left < 60L * total_questions) IS TRUE",
    "seconds_left IS NULL",
)


@dataclass(frozen=True)
class RiskModel:
    """A fitted regression and its target encodings (``excess`` non-completion rate per entity)."""

    regression: LogisticRegressionModel
    records: DataFrame

    @classmethod
    def train(cls, attempts: DataFrame, exams: DataFrame) -> RiskModel:
        """Fit the model on attempts with a known outcome.

        Training uses out-of-fold target encodings. Otherwise each attempt's label would leak
        into its features and the model would overfit.
        """
        labeled_attempts = _with_exam_details(
            attempts.filter("is_completed IS NOT NULL"), exams
        )
        examples = materialize(
            labeled_attempts.selectExpr(
                "id",
                *_PRIOR_ATTEMPTS,
                "total_questions",
                "seconds_left",
                f"int(pmod(xxhash64(id), {_FOLDS})) AS fold",
                "double(NOT is_completed) AS label",
            )
        )
        encodings = materialize(_compute_target_encodings(examples))
        train_df = _with_features(examples, encodings, ["fold"]).select(
            "features", "label"
        )
        regression = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(
            train_df.union(_create_neutral_examples(train_df.sparkSession))
        )
        return cls(
            regression,
            encodings.filter(f"fold = {_FOLDS}").select(*_TARGET_ENCODING_SCHEMA.names),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        run_concurrently(
            self.records.sparkSession,
            [
                partial(self.regression.save, f"{path}/regression"),
                partial(self.records.write.parquet, f"{path}/records"),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        encodings = spark.read.schema(_TARGET_ENCODING_SCHEMA).parquet(
            f"{path}/records"
        )
        return cls(LogisticRegressionModel.load(f"{path}/regression"), encodings)

    def score(self, attempts: DataFrame, exams: DataFrame) -> DataFrame:
        """Predict each attempt's ``risk`` using only its student, exam and start time."""
        attempt_starts = _with_exam_details(
            attempts.select("id", "student_id", "test_id", "start_time"), exams
        )
        predictions = self.regression.transform(
            _with_features(attempt_starts, self.records, [])
        )
        # Round because the last digits depend on the floating-point summation order across tasks.
        risk = F.round(vector_to_array(F.col("probability"))[1], 6)
        return predictions.select(
            F.col("id").alias("submission_id"), risk.alias("risk")
        )


def _with_exam_details(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    exam_details = exams.selectExpr(
        "id AS test_id", "teacher_id", "total_questions", "deadline"
    )
    joined_df = join_lookup(
        attempts, exam_details, ["test_id"], "left", spread_by=["id"]
    )
    return joined_df.withColumn(
        "seconds_left", whole_seconds_between("start_time", "deadline")
    )


def _compute_target_encodings(examples: DataFrame) -> DataFrame:
    """Compute out-of-fold target encodings per entity; fold ``_FOLDS`` uses all the data."""
    residual = F.col("label") - examples.agg(F.avg("label")).scalar()
    entity_labels = union_all(
        examples.selectExpr(
            f"'{entity_col}' AS party",
            f"{entity_col} AS id",
            f"{prior} AS prior",
            "fold",
            "label",
        )
        for entity_col, prior in _PRIOR_ATTEMPTS.items()
    )
    return (
        entity_labels.filter("id IS NOT NULL")
        .groupBy("party", "id", "prior", F.col("fold").alias("own_fold"))
        .agg(F.sum(residual).alias("surprise"), F.count("*").alias("n"))
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {_FOLDS}), own_fold))")
        )
        .groupBy("party", "id", "prior", "fold")
        .agg(F.expr("sum(surprise) / (sum(n) + prior) AS excess"))
    )


def _with_features(
    attempts: DataFrame, encodings: DataFrame, extra_join_keys: list[str]
) -> DataFrame:
    encoded_df = attempts
    for entity_col in _PRIOR_ATTEMPTS:
        join_keys = [entity_col, *extra_join_keys]
        entity_encodings = encodings.filter(F.col("party") == entity_col).selectExpr(
            f"id AS {entity_col}", *extra_join_keys, f"excess AS {entity_col}_excess"
        )
        hot_keys = HotKeys(attempts, join_keys)
        encoded_df = join_lookup(
            encoded_df,
            entity_encodings,
            join_keys,
            "left",
            spread_by=["id"],
            hot=hot_keys,
        )
    feature_array = F.expr(f"array({', '.join(f'double({sql})' for sql in _FEATURES)})")
    return encoded_df.withColumn("features", array_to_vector(feature_array))


def _create_neutral_examples(spark: SparkSession) -> DataFrame:
    """Create one all-zero example per class so that the fit is defined when a class is missing."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURES)))
    return spark.range(2, numPartitions=1).select(
        zero_vector, F.col("id").cast("double")
    )
