"""Impute a request's missing service from its description and its missing commune from its coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from civiclake.catalog import Catalog
from civiclake.functions.documents import (
    DESCRIPTION,
    allow_duplicate_keys,
    null_if_not_string,
)
from civiclake.functions.geo import to_grid_cell
from civiclake.functions.text import null_if_empty, words
from civiclake.models import naive_bayes
from civiclake.operators.latest import most_frequent, get_geolocated_requests
from civiclake.operators.normalize import request_columns, source_paths
from civiclake.operators.paths import select_from_objects, value_at
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_bronze, read_catalog, read_table

HOLDOUT_MODULUS = 5

# Coordinates are snapped to grid cells of about 200 m. Each vote scale is a cell width in multiples of that size.
CELLS_PER_DEGREE = 512
VOTE_SCALES = (2, 8, 32, 128, 512)
CONFIDENT_VOTE_COUNT = 3


def assign_split(label: str, key: str) -> Column:
    """Return ``unlabelled`` if the label is missing, ``test`` for holdout rows, and ``train`` otherwise."""
    is_holdout = col(key) % HOLDOUT_MODULUS == 0
    return (
        when(null_if_empty(label).isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def classify_descriptions(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Predict the category of each request that has a description, using all of its words as features."""
    spark = documents.sparkSession
    columns = ["request_id", "category"]
    description = null_if_not_string(col("doc"), DESCRIPTION, value_at(DESCRIPTION))
    column_exprs = {
        **request_columns(spark, catalog, columns),
        "description": description,
    }
    requests = (
        select_from_objects(
            documents,
            [*source_paths(catalog, columns), DESCRIPTION],
            ["record_id"],
            column_exprs,
        )
        .filter("request_id IS NOT NULL AND description != ''")
        .select(
            "record_id",
            assign_split("category", "record_id").alias("split"),
            "category",
            naive_bayes.feature_set(words("description")).alias("features"),
        )
    )
    with allow_duplicate_keys(spark):
        requests = checkpoint(requests)
    training_data = requests.filter("split = 'train'").selectExpr(
        "features", "category AS label"
    )
    model = naive_bayes.fit(training_data, discount_vague=True)
    return naive_bayes.predict(requests, model, ["record_id"]).selectExpr(
        "record_id",
        "split",
        "category",
        "predicted AS predicted_category",
        "confidence",
    )


def predict_communes(served: DataFrame) -> DataFrame:
    """Predict the commune of each geolocated request from nearby labelled requests.

    This is a nearest-neighbour vote that avoids a pairwise join. Each labelled request votes at the four
    corners of its cell on grids of several scales. Prediction looks up the nearest corner on each
    grid and uses the finest scale whose top commune has enough votes.
    """
    requests = get_geolocated_requests(served, "id", "commune").withColumns(
        to_grid_cell(CELLS_PER_DEGREE)
    )
    split = assign_split("commune", "id").alias("split")
    requests = checkpoint(
        requests.select("request_id", split, "commune", "cell_y", "cell_x")
    )
    label_counts = (
        requests.filter("split = 'train'")
        .groupBy("cell_y", "cell_x", "commune")
        .count()
    )
    exploded_scales = explode(lit(list(VOTE_SCALES))).alias("scale")

    corner_predictions = (
        label_counts.select("*", exploded_scales)
        .selectExpr(
            "*", "explode(array(floor(cell_y / scale), floor(cell_y / scale) + 1)) AS y"
        )
        .selectExpr(
            "*", "explode(array(floor(cell_x / scale), floor(cell_x / scale) + 1)) AS x"
        )
        .groupBy("scale", "y", "x", "commune")
        .agg(F.sum("count").alias("n"))
        .groupBy("scale", "y", "x")
        .agg(most_frequent("commune", "n").alias("winner"), F.max("n").alias("votes"))
    )
    cell_predictions = (
        requests.select("cell_y", "cell_x")
        .distinct()
        .select("*", exploded_scales)
        .selectExpr(
            "*",
            "floor(cell_y / scale + 0.5D) AS y",
            "floor(cell_x / scale + 0.5D) AS x",
        )
        .join(corner_predictions, ["scale", "y", "x"])
        .groupBy("cell_y", "cell_x")
        .agg(
            expr(
                f"min_by(winner, struct(votes < {CONFIDENT_VOTE_COUNT}, scale)) AS winner"
            )
        )
    )
    fallback_commune = (
        label_counts.groupBy("commune")
        .agg(F.sum("count").alias("n"))
        .agg(most_frequent("commune", "n"))
        .scalar()
    )
    return lookup_join(
        requests, cell_predictions, ["cell_y", "cell_x"], ["request_id"], "left"
    ).select(
        "request_id",
        "split",
        "commune",
        coalesce("winner", fallback_commune).alias("predicted_commune"),
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service category of each raw document from its free-text description."""
    return classify_descriptions(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )


def predict_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the commune of each geolocated served request without using boundary data."""
    return predict_communes(read_table(spark, data_dir, "served_requests"))
