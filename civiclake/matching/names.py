"""Normalize spelling variants of place names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct

from civiclake.functions.text import normalize_text, strip_accents
from civiclake.operators.components import summarize_clusters
from civiclake.operators.latest import most_frequent
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_table


def normalize_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each spelling to its most frequent variant, where variants differ only in case, padding or accents."""
    spellings = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_rows"))
    )
    variant_window = Window.partitionBy("plain")
    ranking_key = struct((-col("n_rows")).alias("rank"), col(column).alias("spelling"))
    return spellings.withColumn("plain", normalize_text(strip_accents(column))).select(
        column,
        "n_rows",
        F.min(ranking_key).over(variant_window)["spelling"].alias("usual_spelling"),
        F.sum("n_rows").over(variant_window).alias("group_rows"),
    )


def cluster_typos(silver: DataFrame) -> DataFrame:
    """Cluster each commune's neighborhoods by chains of single edits and map them to the most frequent spelling.

    This avoids pairwise comparison. Two names are one edit apart exactly when they match a common
    template with one wildcard, such as ``To_oin``, so each name is linked to the minimum node of each
    of its templates. The cost is linear in the number of names.
    """
    valid_requests = silver.filter("commune != '' AND neighborhood != ''")
    spellings = checkpoint(
        valid_requests.groupBy("commune", "neighborhood")
        .agg(count("*").alias("n_rows"))
        .withColumn("name", normalize_text("neighborhood"))
        .withColumn("node", expr(_digest("length(commune)", "commune", "name")))
    )
    # The wildcard either replaces the character at its position (width 1) or is inserted before it (width 0).
    template = _digest(
        "length(commune)",
        "commune",
        "place",
        "left(name, place)",
        "substr(name, place + width + 1)",
    )
    name_templates = (
        spellings.select("commune", "name", "node")
        .distinct()
        .selectExpr("*", "explode(array(0, 1)) AS width")
        .filter("length(name) >= width")
        .selectExpr("*", "explode(sequence(0, length(name) - width)) AS place")
        .selectExpr("node AS a", f"{template} AS template")
    )
    # Window partitions stay small: a template matches at most one name per character of the alphabet.
    edges = name_templates.select(
        "a", F.min("a").over(Window.partitionBy("template")).alias("b")
    )
    return summarize_clusters(
        spellings,
        edges,
        ["neighborhood"],
        usual_spelling=most_frequent("neighborhood", "n_rows"),
        n_spellings=count("*"),
    ).select("commune", "neighborhood", "n_rows", "usual_spelling", "n_spellings")


def _digest(*parts: str) -> str:
    """Build SQL for a 16-byte hash of the parts, so a long name does not produce many long keys."""
    string_exprs = ", ".join(f"string({part})" for part in parts)
    return f"unhex(md5(concat_ws(':', {string_exprs})))"


def commune_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical spelling of each commune in the silver snapshot."""
    return normalize_spellings(
        read_table(spark, data_dir, "silver_requests"), "commune"
    )


def neighborhood_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical spelling of each neighborhood in the silver snapshot."""
    return cluster_typos(read_table(spark, data_dir, "silver_requests"))
