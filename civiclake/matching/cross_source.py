"""Record linkage for requests that arrived through different source systems under different ids.

Each report is compared with all reports from the previous two days that other systems sent for the same
service and commune, since a duplicate may share neither words nor place spelling with its original. Links
are then grouped transitively into clusters of any size.

Most candidate pairs are pruned before the join. The model is first fitted on the pairs with coordinates, then
used to compute an upper bound on the match probability for each partner (earlier report) and join key. Only
keys that can reach the minimum probability are joined, so no link is lost. The remaining work, especially
training, is still quadratic in the number of reports per service and commune in two days, so large blocks are
salted across many tasks. Pairs are never materialized: the task that generates them either counts them or
keeps the best match for each report.

Links are scored on place names, timestamps and description text only, so scoring needs no coordinates. The
feature weights are learned from pairs where both records have coordinates, which provide the training label:
whether the two reports refer to the same location.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    to_date,
    transform,
    try_divide,
    when,
    xxhash64,
)

from civiclake.catalog import Catalog
from civiclake.functions.documents import DESCRIPTION
from civiclake.functions.geo import distance_m
from civiclake.functions.temporal import MICROS_PER_MINUTE, to_micros
from civiclake.functions.text import normalize_text, null_if_empty, strip_accents, words
from civiclake.matching.incidents import MAX_HOURS, MAX_METRES
from civiclake.matching.labels import translations
from civiclake.models.logistic import Weights, chosen, fit_weights, with_probability
from civiclake.models.naive_bayes import feature_set
from civiclake.operators.components import summarize_clusters
from civiclake.operators.normalize import request_columns, source_paths, source_system
from civiclake.operators.paths import select_from_objects, value_at
from civiclake.operators.skew import PAIRING_SHARE, lookup_join, salted_join
from civiclake.schemas import SILVER_COLUMNS
from civiclake.session import assumed_settings
from civiclake.sources.scratch import checkpoint, materialize_as_parquet
from civiclake.sources.tables import read_bronze, read_catalog

MINUTES_PER_DAY = 24 * 60
MAX_GAP_MINUTES = MAX_HOURS * 60
MAX_EDIT_DISTANCE = 2

# Lower bound on the length of one degree of latitude.
MIN_METRES_PER_DEGREE = 110_000

# The upper bound and the score sum the same weights in different orders, so allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9

# Bucket boundaries for each feature. Each value is the inclusive lower bound of the next band.
DENSITY_BANDS = (4, 8, 16, 32, 128, 1024)
GAP_HOUR_BANDS = (*range(1, 13), 24)
DATE_GAP_HOUR_BANDS = (1, 12, 24)
DELAY_DAY_BANDS = (2, 3)
SIMILARITY_BANDS = (0.25, 0.5, 0.75)

# Powers of e, rounded up, so the band index approximates the natural log of the count.
COMPETITOR_BANDS = (3, 8)

N_DELAY_BANDS = len(DELAY_DAY_BANDS) + 1

# Number of distinct values each feature can take.
FEATURE_CARDINALITIES = {
    "same_neighborhood": 2,
    "busyness": len(DENSITY_BANDS) + 1,
    "rivals": len(COMPETITOR_BANDS) + 1,
    "name_distance": 4,
    "gap": 4 * (len(GAP_HOUR_BANDS) + 1),
    "delivery": 3 * N_DELAY_BANDS**2,
    "likeness": len(SIMILARITY_BANDS) + 1,
}

# A few megabytes of reports expand to millions of pairs, so keep AQE from coalescing them into large partitions.
TRAINING_SPARK_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}

BLOCKING_KEYS = ["topic", "period"]

# Each pair comes from exactly one composite key: the block, the report's delay band, and the fields both share.
CANDIDATE_JOIN_KEYS = [
    *BLOCKING_KEYS,
    "delay",
    "by_name",
    "by_batch",
    "shared_name",
    "shared_batch",
]

# Reports with equal values for these keys are competitors: only the text shows which one a later report duplicates.
COMPETITOR_KEYS = ["topic", "neighborhood", "minute", "system", "batch_date"]

REPORT_DETAIL_COLUMNS = [
    "record_id",
    "batch_date",
    "delay_days",
    "neighborhood",
    "wording",
    "latitude",
    "longitude",
]
LINK_COLUMNS = [
    "request_id",
    "matched_record_id",
    "matched_request_id",
    "hours_apart",
    "wording_similarity",
]


def link_across_systems(
    documents: DataFrame, catalog: Catalog, min_probability: float = 0.25
) -> DataFrame:
    """Link each report to its most likely earlier match from another system with the same service and commune.

    ``match_probability`` is the probability that both refer to the same location. Links below
    ``min_probability`` are dropped. Ties are broken by highest text similarity, then smallest
    time gap, then earliest ingestion.
    """
    reports = materialize_as_parquet(
        _with_report_features(
            _deduplicate_reports(
                materialize_as_parquet(_parse_requests(documents, catalog), "requests")
            )
        ),
        "reports",
    )
    candidates = materialize_as_parquet(_build_partner_candidates(reports), "offers")
    prior_log_odds = _prior_log_odds(
        *map(col, ("likeness", "busyness", "rivals", "name_distance"))
    )
    training_pairs = _with_pair_features(
        _pairs(
            reports.filter(_has_coordinates()),
            candidates.filter(_has_coordinates()),
            BLOCKING_KEYS,
        )
    )
    training_pairs = training_pairs.withColumn("is_same_spot", _is_same_location())
    with assumed_settings(documents.sparkSession, TRAINING_SPARK_CONF):
        weights = fit_weights(
            training_pairs, FEATURE_CARDINALITIES, "is_same_spot", prior_log_odds
        )

    candidate_pairs = _with_pair_features(
        _generate_candidate_pairs(reports, candidates, weights, min_probability)
    )
    match_columns = {
        "matched_record_id": col("partner.record_id"),
        "matched_request_id": col("partner.request_id"),
        "hours_apart": (col("minute") - col("partner.minute")) / 60,
        "wording_similarity": _jaccard(col("n_shared_words")),
    }
    ranking_key = struct(
        "probability",
        "wording_similarity",
        -col("hours_apart"),
        -col("matched_record_id"),
    )
    return (
        with_probability(candidate_pairs, weights, prior_log_odds)
        .filter(col("probability") >= min_probability)
        .withColumn("n_shared_words", _count_shared_words())
        .withColumns(match_columns)
        .groupBy("record_id")
        .agg(max_by(struct("probability", *LINK_COLUMNS), ranking_key).alias("best"))
        .select(
            "record_id",
            *(f"best.{name}" for name in LINK_COLUMNS),
            col("best.probability").alias("match_probability"),
        )
    )


def group_links(links: DataFrame) -> DataFrame:
    """Add ``group_id`` (the minimum record id in the link's connected component) and ``group_size`` to each link."""
    edges = links.selectExpr("record_id AS a", "matched_record_id AS b")
    return summarize_clusters(
        links.withColumn("node", col("record_id")),
        edges,
        ["record_id"],
        group_id=F.min(least("record_id", "matched_record_id")),
        # Every record in a group except the earliest has exactly one link.
        group_size=count("*") + 1,
    ).drop("node")


def _parse_requests(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse silver rows that have a service, commune and timestamp. Normalize names and add source system and tokens."""
    columns = [column for column in SILVER_COLUMNS if column != "status"]
    column_exprs = {
        **request_columns(documents.sparkSession, catalog, columns),
        "system": source_system(catalog),
        "wording": feature_set(words(value_at(DESCRIPTION))),
    }
    paths = [*source_paths(catalog, columns), DESCRIPTION]
    parsed = select_from_objects(
        documents, paths, ["record_id", "batch_date"], column_exprs
    )
    valid_requests = parsed.dropna(subset=["request_id", "request_timestamp"])
    normalized_columns = {
        name: null_if_empty(normalize_text(strip_accents(name)))
        for name in ("category", "commune", "neighborhood")
    }
    return valid_requests.filter(
        "trim(category) != '' AND trim(commune) != ''"
    ).withColumns(normalized_columns)


def _deduplicate_reports(requests: DataFrame) -> DataFrame:
    """Deduplicate resent reports and add ``topic``, a hash of the commune and the language-independent service."""
    derived_columns = {
        "topic": xxhash64(coalesce("translation", "category"), "commune"),
        "minute": floor(to_micros("request_timestamp") / MICROS_PER_MINUTE),
        "delay_days": datediff("batch_date", to_date("request_timestamp")),
    }
    return (
        lookup_join(
            requests, translations(requests), ["category"], ["record_id"], "left"
        )
        .withColumns(derived_columns)
        .groupBy("topic", "minute", "system", "request_id")
        .agg(min_by(struct(*REPORT_DETAIL_COLUMNS), "record_id").alias("first_copy"))
        .select("topic", "minute", "system", "request_id", "first_copy.*")
        .withColumn("period", floor(col("minute") / MAX_GAP_MINUTES))
    )


def _with_report_features(reports: DataFrame) -> DataFrame:
    """Precompute per-report features to minimize the work done for each pair."""
    char_hashes = transform(
        regexp_extract_all("neighborhood", lit("(?s)(.)")), lambda char: xxhash64(char)
    )
    features = {
        "delay_band": _bucketize("delay_days", DELAY_DAY_BANDS),
        "has_clock": (pmod("minute", lit(MINUTES_PER_DAY)) != 0).cast("int"),
        "n_words": array_size("wording"),
        "word_bits": _bit_signature("wording"),
        "letter_bits": _bit_signature(char_hashes),
    }
    return reports.withColumns(features)


def _bit_signature(hashes: Column | str) -> Column:
    """Set one of 64 bits per hash. Hamming distance is a lower bound on the size of two sets' symmetric difference."""
    one = lit(1).cast("long")
    bits = transform(
        hashes,
        lambda value: call_function("shiftleft", one, value.bitwiseAND(63).cast("int")),
    )
    return aggregate(
        bits, lit(0).cast("long"), lambda signature, bit: signature.bitwiseOR(bit)
    )


def _pairs(
    reports: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    where: Column | bool = True,
) -> DataFrame:
    """Join each report on ``keys`` to every candidate it could duplicate, nested as a ``partner`` struct."""
    # Force a sort-merge join: both sides are much smaller on disk than in memory, so Spark would broadcast one.
    candidates = candidates.select(*keys, struct("*").alias("partner")).hint("merge")
    gap_minutes = col("minute") - col("partner.minute")
    is_earlier = (gap_minutes > 0) | (
        (gap_minutes == 0) & (col("partner.record_id") < col("record_id"))
    )
    is_cross_source = (col("system") != col("partner.system")) & (
        col("request_id") != col("partner.request_id")
    )
    join_condition = (
        is_earlier & (gap_minutes <= MAX_GAP_MINUTES) & is_cross_source & where
    )
    return salted_join(
        reports,
        candidates,
        keys,
        ["record_id"],
        where=join_condition,
        min_share=PAIRING_SHARE,
    )


def _generate_candidate_pairs(
    reports: DataFrame, candidates: DataFrame, weights: Weights, min_probability: float
) -> DataFrame:
    """Generate the ``_pairs`` of each block, pruning join keys on which no report can reach ``min_probability``."""
    keyed_candidates = _explode_join_keys(
        candidates.withColumn("delay", explode(lit(list(range(N_DELAY_BANDS)))))
    )
    max_probability = 1 / (1 + exp(-_max_log_odds(weights) - ROUNDING_TOLERANCE))
    # Wrapping the bound in explode makes Spark evaluate it once instead of inlining its parts into the filter.
    keyed_candidates = keyed_candidates.withColumn(
        "at_best", explode(array(max_probability))
    ).filter(col("at_best") >= min_probability)
    keyed_candidates = materialize_as_parquet(
        keyed_candidates.drop("at_best"), "routes"
    )

    keyed_reports = _explode_join_keys(reports.withColumn("delay", col("delay_band")))
    semi_join_keys = [*BLOCKING_KEYS, "delay", "by_name", "by_batch"]
    keyed_reports = lookup_join(
        keyed_reports,
        keyed_candidates.select(semi_join_keys).distinct(),
        semi_join_keys,
        ["record_id"],
        "left_semi",
    )
    key_flags_match = (col("by_name") == _matches_partner("neighborhood")) & (
        col("by_batch") == _matches_partner("batch_date")
    )
    return _pairs(keyed_reports, keyed_candidates, CANDIDATE_JOIN_KEYS, key_flags_match)


def _explode_join_keys(df: DataFrame) -> DataFrame:
    """Explode each row into every combination of joining on neighborhood and batch date or not. Nulls never match."""
    for key, column in {"name": "neighborhood", "batch": "batch_date"}.items():
        match_flags = when(isnull(column), lit([False])).otherwise(lit([False, True]))
        df = df.withColumn(f"by_{key}", explode(match_flags))
        df = df.withColumn(f"shared_{key}", when(col(f"by_{key}"), col(column)))
    return df


def _max_log_odds(weights: Weights) -> Column:
    """Return an upper bound on the log-odds for a candidate and join key, over all time gaps and text similarities."""
    competitor_bands = range(FEATURE_CARDINALITIES["rivals"])
    density_bands = range(FEATURE_CARDINALITIES["busyness"])

    def max_location_score(by_name: int, busyness: int, rivals: int) -> float:
        max_score = max(
            _prior_log_odds(similarity_band, busyness, rivals, distance, max)
            + weight
            + weights["name_distance"][distance]
            for similarity_band, weight in enumerate(weights["likeness"])
            for distance in (
                [0] if by_name else range(1, FEATURE_CARDINALITIES["name_distance"])
            )
        )
        return (
            max_score
            + weights["same_neighborhood"][by_name]
            + weights["busyness"][busyness]
            + weights["rivals"][rivals]
        )

    location_scores = [
        max_location_score(*combination)
        for combination in product((0, 1), density_bands, competitor_bands)
    ]
    busyness = expr("if(by_name, neighborhood_busyness, topic_busyness)")
    location_offset = (
        col("by_name").cast("int") * len(density_bands) + busyness
    ) * len(competitor_bands)
    different_batch, same_batch, unknown_batch = weights["delivery"].reshape(3, -1)
    delivery_weights = [*map(max, different_batch, unknown_batch), *same_batch]
    delivery_index = _delivery_feature(
        col("by_batch").cast("int"), col("delay"), col("delay_band")
    )
    max_gap_weight = float(weights["gap"].max())
    return (
        chosen(location_scores, location_offset + col("rival_band"))
        + chosen(delivery_weights, delivery_index)
        + max_gap_weight
    )


def _prior_log_odds[T](
    likeness: T,
    busyness: T,
    rivals: T,
    name_distance: T,
    greatest: Callable = F.greatest,
) -> T:
    """Return the prior: without training coordinates, a link needs similar names and either low density or similar text.

    Competitors split the location-based odds; otherwise one of many would be linked on a few coincidental words.
    """
    return (
        greatest((likeness - busyness) / 2 - rivals, 2 * (likeness - 2)) - name_distance
    )


def _build_partner_candidates(reports: DataFrame) -> DataFrame:
    """Emit each candidate partner for its own period and the next, with competitor and per-period density bands."""
    periods = explode(array("period", col("period") + 1))
    competitor_counts = (
        reports.groupBy(*COMPETITOR_KEYS)
        .agg(count("*").alias("n_rivals"))
        .filter("n_rivals > 1")
    )
    candidates = lookup_join(
        _drop_redundant_reports(reports),
        competitor_counts,
        COMPETITOR_KEYS,
        ["record_id"],
        "left",
    )
    candidates = candidates.withColumn(
        "rival_band", _bucketize("n_rivals", COMPETITOR_BANDS)
    ).drop("n_rivals")
    candidates = candidates.withColumn("period", periods)
    for name, keys in {
        "topic_busyness": BLOCKING_KEYS,
        "neighborhood_busyness": [*BLOCKING_KEYS, "neighborhood"],
    }.items():
        counts = reports.withColumn("period", periods).groupBy(*keys).count()
        bands = counts.select(*keys, _bucketize("count", DENSITY_BANDS).alias(name))
        candidates = lookup_join(candidates, bands, keys, ["record_id"])
    return candidates


def _drop_redundant_reports(reports: DataFrame) -> DataFrame:
    """Drop reports that can be neither selected as a partner nor used for training. Results are unaffected.

    Among reports with identical features, the first wins every tie. Their request ids differ, so the second is
    kept as a fallback for reports that share the first one's id. The rest are kept only if they have coordinates.
    """
    duplicate_window = Window.partitionBy(
        "topic", "minute", "system", "batch_date", "neighborhood", "wording"
    )
    has_coordinates = _has_coordinates()
    without_coordinates = reports.filter(~has_coordinates).withColumn(
        "place", row_number().over(duplicate_window.orderBy("record_id"))
    )
    return reports.filter(has_coordinates).unionByName(
        without_coordinates.filter("place <= 2").drop("place")
    )


def _has_coordinates() -> Column:
    return isnotnull("latitude") & isnotnull("longitude")


def _is_same_location() -> Column:
    """Check whether a pair is within ``MAX_METRES``. Null for identical coordinates, which indicate a placeholder."""
    metres = distance_m(
        col("latitude"),
        col("longitude"),
        col("partner.latitude"),
        col("partner.longitude"),
    )
    is_far = (
        F.abs(col("latitude") - col("partner.latitude"))
        > MAX_METRES / MIN_METRES_PER_DEGREE
    )
    return when(is_far, False).when(metres > 0, metres <= MAX_METRES)


def _with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add the bucketized pair features listed in ``FEATURE_CARDINALITIES``.

    The time gap is less informative when a system sends only the date. Full name and text comparisons are skipped
    when the bit signatures already rule out a match. One edit changes at most two bits of a name's signature.
    """
    char_hamming, word_hamming = (
        expr(f"bit_count({bits} ^ partner.{bits})")
        for bits in ("letter_bits", "word_bits")
    )
    max_shared_words = (col("n_words") + col("partner.n_words") - word_hamming) / 2
    edit_distance = levenshtein(
        "neighborhood", "partner.neighborhood", MAX_EDIT_DISTANCE
    )
    metrics = {
        "n_shared_words": when(
            _jaccard(max_shared_words) >= SIMILARITY_BANDS[0], _count_shared_words()
        ),
        "typos": when(char_hamming > 2 * MAX_EDIT_DISTANCE, -1)
        .when(col("same_neighborhood") == 1, 0)
        .otherwise(edit_distance),
    }
    bands_by_precision = enumerate([DATE_GAP_HOUR_BANDS] * 3 + [GAP_HOUR_BANDS])
    gap_lookup = [
        4 * bisect_right(bands, hours) + precision
        for precision, bands in bands_by_precision
        for hours in range(MAX_HOURS + 1)
    ]
    gap_index = expr(
        f"int((2 * has_clock + partner.has_clock) * {MAX_HOURS + 1} + (minute - partner.minute) DIV 60)"
    )
    same_batch = expr("coalesce(int(batch_date = partner.batch_date), 2)")
    features = {
        "busyness": expr(
            "if(same_neighborhood = 1, partner.neighborhood_busyness, partner.topic_busyness)"
        ),
        "rivals": col("partner.rival_band"),
        "name_distance": expr(
            "CASE WHEN typos < 0 THEN 3 WHEN typos = 0 THEN 0 WHEN typos > 0 THEN 1 ELSE 2 END"
        ),
        "gap": get(expr(f"array{tuple(gap_lookup)}"), gap_index),
        "delivery": _delivery_feature(
            same_batch, col("delay_band"), col("partner.delay_band")
        ),
        "likeness": _bucketize("similarity", SIMILARITY_BANDS),
    }
    pairs = pairs.withColumn(
        "same_neighborhood", _matches_partner("neighborhood").cast("int")
    ).withColumns(metrics)
    return pairs.withColumn("similarity", _jaccard(col("n_shared_words"))).withColumns(
        features
    )


def _matches_partner(column: str) -> Column:
    return coalesce(col(column) == col(f"partner.{column}"), lit(False))


def _delivery_feature(
    same_batch: Column, delay: Column, partner_delay: Column
) -> Column:
    """Cross the batch match with both delay bands, since two late reports rarely share a batch by chance.

    ``same_batch`` is 0 or 1, or 2 if either batch date is unknown.
    """
    return (same_batch * N_DELAY_BANDS + delay) * N_DELAY_BANDS + partner_delay


def _bucketize(column: str, boundaries: Iterable[float]) -> Column:
    """Return the bucket index: the number of boundaries at or below the value, or 0 for null."""
    return sum(when(col(column) >= boundary, 1).otherwise(0) for boundary in boundaries)


def _count_shared_words() -> Column:
    return array_size(array_intersect("wording", "partner.wording"))


def _jaccard(n_shared: Column) -> Column:
    return try_divide(n_shared, col("n_words") + col("partner.n_words") - n_shared)


def cross_source_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and group the raw documents that likely duplicate a request already sent through another system."""
    return group_links(
        checkpoint(
            link_across_systems(
                read_bronze(spark, data_dir), read_catalog(spark, data_dir)
            )
        )
    )
