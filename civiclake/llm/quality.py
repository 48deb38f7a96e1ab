"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from civiclake.llm.corpus import ROW_KEY, join_document_results, text_or_empty, row_key
from civiclake.operators.paths import select_once
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import checkpoint, materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
GROUP = ("lang", "source")

# Base rules: shorter or more repetitive texts are rejected regardless of language or source.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Tukey's fence for extreme outliers, in interquartile ranges (IQR).
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50

# Sketch bin boundaries grow geometrically by this factor. Values below the minimum are clamped to it.
BIN_GROWTH = 1.01
MIN_SKETCH_VALUE = 1e-6

# Aggregation levels at which sketches are merged.
BY_SOURCE, BY_LANGUAGE, OVERALL = range(3)


@dataclass(frozen=True)
class QualityRule:
    """Bounds the ratio of two metrics to the typical range for similar documents.

    ``min_spread`` is a floor on the interquartile range. Without it, a source whose documents mostly
    have no symbols, or are mostly duplicates of one text, would treat any deviation as an outlier.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False

    @property
    def ratio(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, has_lower_limit=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)

# Sorting makes duplicate trigrams adjacent; each duplicate then marks its three word positions as repeated.
SORTED_TRIGRAMS_SQL = """
    if(size(words) < 3, array(), sort_array(transform(
        sequence(0, size(words) - 3),
        i -> named_struct('words', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'place', i))))"""
REPEATED_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(places, (place, i) -> windows[i] = get(windows, i - 1) OR windows[i] = get(windows, i + 1)),
        place -> array(place, place + 1, place + 2)))))"""


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's key, language and source with its word, character, line and repetition counts."""
    df = documents.select(*row_key(*GROUP), *GROUP, text_or_empty("text").alias("text"))
    df = _with_columns_no_inline(
        df,
        words=regexp_extract_all("text", lit(WORD), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        n_symbols=_count_characters(SYMBOLS),
        n_capitals=_count_characters(r"\p{Lu}"),
        n_non_letters=length(regexp_replace("text", r"[\p{L}\x20\x09-\x0D\p{M}]+", "")),
    )
    df = _with_columns_no_inline(df.drop("text"), ordered=expr(SORTED_TRIGRAMS_SQL))
    df = _with_columns_no_inline(
        df, windows=col("ordered.words"), places=col("ordered.place")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(REPEATED_WORDS_SQL),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
        "n_non_letters": col("n_non_letters"),
    }
    df = df.select(
        *ROW_KEY,
        *GROUP,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return df.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def sketch_ratios(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the documents that pass the base rules by language, source, ``rule`` and ``bin``.

    This is the quantile sketch of Masson, Rim and Lee, "DDSketch" (2019), stored as a table. Quantiles are
    accurate to one percent, with at most a few thousand bins. Sketches merge by summing their counts, so
    the result is independent of partitioning and order, and sketches from other batches can be appended.
    """
    bins = (
        ceil(log(BIN_GROWTH, greatest(rule.ratio, lit(MIN_SKETCH_VALUE)))).alias(
            rule.name
        )
        for rule in rules
    )
    binned = (
        metrics.filter("NOT base_failed")
        .select(*GROUP, *bins)
        .unpivot(list(GROUP), None, "rule", "bin")
    )
    return binned.groupBy(*GROUP, "rule", "bin").count()


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute each rule's thresholds (``limits``) per language and source, ``fence`` IQRs beyond the quartiles.

    A source with fewer than ``min_documents`` in a language falls back to the thresholds from that
    language's merged sketches. A rare language falls back to the corpus-wide thresholds.
    """
    level = col("level")
    merged = sketches.withColumn(
        "level", explode(lit([BY_SOURCE, BY_LANGUAGE, OVERALL]))
    ).withColumns(
        {
            "lang": when(level != OVERALL, col("lang")),
            "source": when(level == BY_SOURCE, col("source")),
        }
    )
    merged = merged.groupBy("level", *GROUP, "rule", "bin").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy("level", *GROUP, "rule")
    totals = {
        "rank": F.sum("count").over(window.orderBy("bin")),
        "n_documents": F.sum("count").over(window),
    }
    bounds = struct(
        *(_compute_iqr_bounds(rule, fence).alias(rule.name) for rule in rules)
    )
    is_reliable = (F.max("n_documents") >= min_documents) | (level == OVERALL)
    thresholds = checkpoint(
        merged.withColumns(totals)
        .groupBy("level", *GROUP)
        .agg(when(is_reliable, bounds).alias("limits"))
    )

    language_thresholds = thresholds.filter(level == BY_LANGUAGE).select(
        "lang", col("limits").alias("language_limits")
    )
    source_thresholds = lookup_join(
        thresholds.filter(level == BY_SOURCE), language_thresholds, ["lang"], ["source"]
    )
    corpus_thresholds = thresholds.filter(level == OVERALL).select("limits").scalar()
    return source_thresholds.select(
        *GROUP, coalesce("limits", "language_limits", corpus_thresholds).alias("limits")
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return each row's metrics, the names of the rules it violates (``broken_rules``) and a ``kept`` flag.

    A document is kept if it passes the base rules and is within all thresholds (inclusive) for its
    language and source. The thresholds only exclude outliers, so a clean source loses no documents.

    Null text has no words and fails the base rules. A null language or source forms its own group.
    Duplicate rows are counted and returned individually, regardless of their ids. Other columns are
    ignored, and empty input returns no rows.
    """
    metrics = materialize_as_parquet(
        compute_quality_metrics(documents), "quality-measures"
    )
    thresholds = fit_thresholds(
        sketch_ratios(metrics, rules), rules, fence, min_documents
    )
    with_thresholds = lookup_join(metrics, thresholds, GROUP, ROW_KEY, "left")
    violations = (
        when(
            ~rule.ratio.between(
                col(f"limits.{rule.name}.low"), col(f"limits.{rule.name}.high")
            ),
            rule.name,
        )
        for rule in rules
    )
    evaluated = with_thresholds.withColumn(
        "broken_rules", array_compact(array(*violations))
    ).drop("limits")
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns."""
    rejected = (
        evaluate_quality(documents, rules, fence)
        .filter("NOT kept")
        .select(*ROW_KEY)
        .distinct()
    )
    return join_document_results(documents, rejected, "left_anti", *GROUP).select(
        "document.*"
    )


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator, so the optimizer cannot inline them into a lambda that runs once per word."""
    return select_once(df, df.columns, columns)


def _count_characters(char_class: str) -> Column:
    return length(regexp_replace("text", f"[^{char_class}]+", ""))


def _compute_iqr_bounds(rule: QualityRule, fence: float) -> Column:
    """Aggregate a group's ranked sketch bins into the rule's ``low`` and ``high`` thresholds."""
    quartile_conditions = (
        (col("rule") == rule.name) & (col("rank") >= q * col("n_documents"))
        for q in (0.25, 0.75)
    )
    q1, q3 = (
        F.pow(BIN_GROWTH, F.min(when(condition, col("bin"))))
        for condition in quartile_conditions
    )
    margin = fence * greatest(q3 - q1, lit(rule.min_spread))
    low = q1 - margin if rule.has_lower_limit else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))
