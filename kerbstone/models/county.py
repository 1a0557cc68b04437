"""Predict a ticket's county from its location and issuer."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import streets
from kerbstone.functions.codes import COUNTIES, OTHER_COUNTY
from kerbstone.models.holdout import is_held_out
from kerbstone.scratch import materialize_measured

_FEATURE_COLUMNS = ["precinct", "street_name", "intersecting_street", "issuer_code"]
_HASH_BUCKETS = 2**16
# Most buckets are empty for most counties, so a pseudo-count of 1 would over-smooth rare streets.
_SMOOTHING = 0.02


def predict_county(tickets: DataFrame) -> DataFrame:
    """Return `predicted_county` for 'unknown' county tickets and 'held_out' evaluation tickets.

    Uses naive Bayes on hashed features, which trains in one pass and needs no vocabulary.
    """
    county = F.col("county_normalized")
    role = (
        F.when(county == OTHER_COUNTY, "unknown")
        .when(is_held_out(F.col("summons_number")), "held_out")
        .otherwise("training")
    )
    is_training = F.col("ticket_role") == "training"
    dataset, metrics = materialize_measured(
        tickets.withColumn(
            "precinct", streets.precinct_number(F.col("violation_location"))
        ).select(
            "summons_number", role.alias("ticket_role"), county, *_FEATURE_COLUMNS
        ),
        "county-clues",
        counties=F.sort_array(F.collect_set(F.when(is_training, county))),
    )
    county_names = F.lit(metrics["counties"] or [COUNTIES[0]])

    features = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=_FEATURE_COLUMNS, outputCol="features"
    )
    features = features.transform(dataset)
    if len(metrics["counties"]) > 1:
        label = F.array_position(county_names, county) - 1
        train_df = features.filter(is_training).withColumn("label", label)
        model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)
        predictions = model.transform(features.filter(~is_training))
    else:
        predictions = dataset.filter(~is_training).withColumn("prediction", F.lit(0))
    predicted_county = F.get(county_names, F.col("prediction").cast("int")).alias(
        "predicted_county"
    )
    return predictions.select("summons_number", "ticket_role", county, predicted_county)
