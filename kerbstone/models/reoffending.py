"""Predict from a plate's first ticket whether it will become a repeat offender."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.models.holdout import is_held_out
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import filter_usable_plates
from kerbstone.scratch import materialize_measured, new_path

_TICKET_FEATURE_COLUMNS = [
    "plate_type",
    "registration_state",
    "vehicle_body_type",
    "vehicle_make",
]
# Include the month because a plate first seen later has had less time to reoffend.
_FEATURE_COLUMNS = [*_TICKET_FEATURE_COLUMNS, "first_month"]
_HASH_BUCKETS = 2**12


def score_plates(tickets: DataFrame, threshold: int = REPEAT_THRESHOLD) -> DataFrame:
    """Return each plate's predicted probability of reaching `threshold` tickets, and its label.

    The model is a logistic regression, fitted on the plates that are not `held_out`.
    """
    label = F.col("is_repeat").cast("double")
    plates, metrics = materialize_measured(
        _get_first_ticket_features(tickets, threshold),
        "first-tickets",
        repeat_rate=F.avg(F.when(~F.col("held_out"), label)),
    )
    output_columns = ["plate_id", "is_repeat", "held_out"]
    base_rate = metrics["repeat_rate"]
    if base_rate in (None, 0, 1):
        return plates.select(
            *output_columns,
            F.lit(0.5 if base_rate is None else base_rate).alias("score"),
        )

    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=_FEATURE_COLUMNS, outputCol="features"
    )
    # Aggregate identical examples into weighted rows so solver cost does not grow with plate count.
    train_df = (
        plates.filter(~F.col("held_out"))
        .groupBy(*_FEATURE_COLUMNS, label.alias("label"))
        .count()
    )
    model = _fit(hasher.transform(train_df))
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(hasher.transform(plates)).select(*output_columns, score)


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    model = LogisticRegression(
        weightCol="count", regParam=0.02, maxIter=25, tol=1e-4
    ).fit(train_df)
    # Save and reload the model to drop its training summary. The summary references the session,
    # which Spark 4.1 cannot serialize to executors once it has observed a query.
    path = new_path(train_df.sparkSession, "reoffending-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _get_first_ticket_features(tickets: DataFrame, threshold: int) -> DataFrame:
    is_undated = F.col("issued_at").isNull().alias("undated")
    first_ticket = F.min(
        F.struct(
            is_undated,
            "issued_at",
            "summons_number",
            "issue_day",
            *_TICKET_FEATURE_COLUMNS,
        )
    )
    return (
        filter_usable_plates(tickets)
        .groupBy("plate_id")
        .agg(
            (F.count("*") >= threshold).alias("is_repeat"), first_ticket.alias("first")
        )
        .select(
            "plate_id",
            "is_repeat",
            is_held_out(F.col("first.summons_number")).alias("held_out"),
            dates.format_month_or_unknown(F.col("first.issue_day")).alias(
                "first_month"
            ),
            *(f"first.{column}" for column in _TICKET_FEATURE_COLUMNS),
        )
    )
