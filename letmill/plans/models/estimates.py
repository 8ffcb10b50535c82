"""Predict rents and property types. Both models train only on homes first seen before a cutoff date."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    expr,
    ifnull,
    isnotnull,
    lit,
    ln,
    lower,
    regexp_extract_all,
    struct,
    substring_index,
    when,
)

from letmill.functions.addresses import normalize_place_name
from letmill.operators.archive import (
    MAX_RENT,
    MIN_RENT,
    has_plausible_rent,
    get_latest_rows,
    town,
)
from letmill.operators.rows import last_per_key, skew_join
from letmill.schemas import HOME_KEY
from letmill.sources.tables import read_table
from letmill.workspace import materialize

TRAINING_CUTOFF = date(2024, 2, 5)
SIZE_COLUMNS = (
    "livingsurface",
    "totalvolume",
    "rooms",
    "bedrooms",
    "bathrooms",
    "totalfloors",
)

# Features are hashed, so the rent model does not grow with the data.
NUM_RENT_FEATURES = 512

# Pseudo-count of counterexamples added to each token, which down-weights rare tokens.
TOKEN_PRIOR_HOMES = 1

# Pseudo-count of average homes added to each town, which shrinks its rent level towards the overall level.
TOWN_PRIOR_HOMES = 1


def _property_type_label() -> Column:
    return normalize_place_name(substring_index("propertytype", ",", 1)).alias(
        "known_type"
    )


def _read_homes_with_split(
    spark: SparkSession, data_dir: str, learn_before: date, *columns: str | Column
) -> DataFrame:
    homes = get_latest_rows(
        read_table(spark, data_dir, "listing_archive"),
        _property_type_label(),
        *SIZE_COLUMNS,
        *columns,
    )
    return homes.withColumn("is_earlier", col("first_seen").cast("date") < learn_before)


def _build_rent_features(homes: DataFrame) -> DataFrame:
    """Build hashed features with log-transformed sizes. If the area is missing, other sizes get separate weights."""
    area_missing = "ifnull(livingsurface, 0) <= 0"
    features = {
        "known_type": col("known_type"),
        "furnishing": normalize_place_name("furnishedstate"),
    }
    for size_col in SIZE_COLUMNS:
        features[f"log_{size_col}"] = expr(f"if({area_missing}, null, ln({size_col}))")
        features[f"log_{size_col}_alone"] = expr(
            f"if({area_missing}, ln({size_col}), null)"
        )
        features[f"gaps_{size_col}"] = expr(
            f"concat({area_missing}, ln({size_col}) IS NULL)"
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_RENT_FEATURES
    )
    return hasher.transform(homes.withColumns(features))


def rent_estimate(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the rent of every home first seen on or after `learn_before`, including those with rent on request.

    A ridge regression predicts log rent from size, property type and furnishing. Each prediction is
    then adjusted by the town's rent level, which is the smoothed mean residual for that town.
    """
    homes = _build_rent_features(
        _read_homes_with_split(
            spark, data_dir, learn_before, town(), "price", "furnishedstate"
        )
    )
    log_rent = when(col("is_earlier") & has_plausible_rent(), ln("price")).alias(
        "label"
    )
    homes = materialize(
        homes.select(*HOME_KEY, "price", "town", "is_earlier", "features", log_rent)
    )

    training_data = homes.filter("label IS NOT NULL")
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = homes.withColumn(
            "prediction", lit(min_label or math.log(MIN_RENT * MAX_RENT) / 2)
        )
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training_data)
            .transform(homes)
        )

    smoothed_residual = F.sum(col("label") - col("prediction")) / (
        count("*") + TOWN_PRIOR_HOMES
    )
    town_effects = (
        scored.filter("label IS NOT NULL")
        .groupBy("town")
        .agg(smoothed_residual.alias("level"))
    )
    estimate_sql = f"least(greatest(round(exp(prediction + ifnull(level, 0))), {MIN_RENT}), {MAX_RENT}) AS estimated_rent"
    return skew_join(
        scored.filter("NOT is_earlier"), town_effects, ["town"], "left"
    ).selectExpr(*HOME_KEY, "price", estimate_sql)


def _extract_feature_tokens() -> Column:
    """Return all distinct description words, a log-scale bucket per size, and an empty token shared by all homes."""
    words = regexp_extract_all(
        lower(ifnull("description", lit(""))), lit(r"\p{L}[\p{L}\p{N}_]*|\p{N}+"), 0
    )
    size_buckets = (
        expr(f"concat_ws(':', '{size_col}', floor(2 * ln({size_col})), '')")
        for size_col in SIZE_COLUMNS
    )
    return array_union(words, array(lit(""), *size_buckets))


def property_type_fill(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the property type of every home that lacks one or was first seen on or after `learn_before`.

    The model is a decision list: each token predicts its most frequent type, and a home takes the prediction
    of its most reliable token. The model is a table with one row per token, so it supports any number of classes.
    """
    is_training = (col("is_earlier") & isnotnull("known_type")).alias("teaches")
    homes = _read_homes_with_split(spark, data_dir, learn_before, "description")
    homes = materialize(
        homes.select(
            *HOME_KEY,
            "known_type",
            is_training,
            _extract_feature_tokens().alias("clues"),
        )
    )
    tokens = homes.select(
        *HOME_KEY, "known_type", "teaches", explode("clues").alias("clue")
    )

    counts = tokens.filter("teaches").groupBy("clue", "known_type").count()
    decision_list = counts.groupBy("clue").agg(
        F.max(struct("count", "known_type"))["known_type"].alias("predicted_type"),
        (F.max("count") / (F.sum("count") + TOKEN_PRIOR_HOMES)).alias("reliability"),
    )
    predictions = skew_join(
        tokens.filter("NOT teaches"), decision_list, ["clue"], "left"
    )
    return last_per_key(
        predictions, HOME_KEY, ["reliability", "predicted_type"]
    ).select(*HOME_KEY, "known_type", "predicted_type")
