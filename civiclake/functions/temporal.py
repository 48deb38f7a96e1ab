"""Request timestamp parsing from Unix epochs and date patterns, independent of the session time zone."""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_diff,
    try_to_timestamp,
    unix_micros,
    when,
)

from civiclake.functions.text import DECIMAL_NUMBER

log = logging.getLogger(__name__)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epoch seconds at the start of years 1 and 10000.
YEAR_1_EPOCH_SECONDS = -62_135_596_800
YEAR_10000_EPOCH_SECONDS = 253_402_300_800

EPOCH_FORMAT = "epoch"
NUMBER_PARTS = r"\A\s*([+-]?)(\d*)\.?(\d*)[eE]?([+-]?\d*)"

# The regex for each numeric date field, and its default value when a pattern omits it.
DATE_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "SSSSSS": r"\d{1,6}",
}
DATE_FIELD_DEFAULTS = {
    "yyyy": "1970",
    "MM": "01",
    "dd": "01",
    "HH": "00",
    "mm": "00",
    "ss": "00",
    "SSSSSS": "0",
}
ISO_TEMPLATE = "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}.{SSSSSS}"

PATTERN_TOKEN = re.compile(
    r"'(?P<quoted>(?:[^']|'')*)'|(?P<letter>[A-Za-z])(?P=letter)*|.", re.DOTALL
)
ZONE_LETTERS = frozenset("VzOXxZ")


class NumericPattern(NamedTuple):
    """A regex for strings that match a date pattern, and the replacement that rewrites them in ISO format."""

    shape: str
    iso_replacement: str


def _unix_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_unix_epoch(), timestamp)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return timestamp_diff("MICROSECOND", start, end)


def utc_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC timestamp literal, defaulting to now. A naive ``timestamp`` is treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def compile_numeric_pattern(pattern: str) -> NumericPattern | None:
    """Compile a pattern of ``DATE_FIELD_REGEXES`` fields and literals to a regex; return ``None`` for any other."""
    regex_parts, groups = [], {}
    for token in PATTERN_TOKEN.finditer(pattern):
        if token["quoted"] is not None:
            regex_parts.append(re.escape(token["quoted"].replace("''", "'") or "'"))
        elif token[0] in DATE_FIELD_REGEXES and token[0] not in groups:
            regex_parts.append(f"({DATE_FIELD_REGEXES[token[0]]})")
            groups[token[0]] = f"${len(groups) + 1}"
        elif token["letter"] or token[0] in "'[]{}#":
            return None
        else:
            regex_parts.append(re.escape(token[0]))
    return (
        NumericPattern(
            rf"\A{''.join(regex_parts)}\z",
            ISO_TEMPLATE.format_map(DATE_FIELD_DEFAULTS | groups),
        )
        if groups
        else None
    )


def _get_pattern_letters(pattern: str) -> set[str]:
    return {
        token["letter"] for token in PATTERN_TOKEN.finditer(pattern) if token["letter"]
    }


def filter_valid_patterns(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Return only the valid date patterns, so that one bad catalog entry does not fail a load."""

    def is_valid(pattern: str) -> bool:
        if compile_numeric_pattern(pattern):
            return True
        try:
            spark.range(1).select(parse_with_pattern(lit(""), pattern)).first()
        except PySparkException:
            log.warning(
                "Ignoring the date pattern %r, which Spark does not understand", pattern
            )
            return False
        return bool(_get_pattern_letters(pattern))

    return [pattern for pattern in patterns if is_valid(pattern)]


def _extract_integer_part(number: Column) -> Column:
    """Return a decimal string's integer part after applying its exponent. Casting to double would round first."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, NUMBER_PARTS, group) for group in range(1, 5)
    )
    n_digits = length(integer) + coalesce(
        nullif(exponent, lit("")).try_cast("int"), lit(0)
    )
    return concat(
        sign, lit("0"), rpad(concat(integer, fraction), n_digits, "0")
    ).try_cast("bigint")


def parse_epoch(text: Column) -> Column:
    """Parse a numeric string as epoch seconds, truncated toward zero; null outside the years 1 to 9999."""
    magnitude = F.abs(text.try_cast("double"))
    truncated = when(magnitude < 1, 0).when(
        magnitude <= YEAR_10000_EPOCH_SECONDS, _extract_integer_part(text)
    )
    seconds = when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).otherwise(
        truncated
    )
    is_epoch = text.rlike(DECIMAL_NUMBER) & seconds.between(
        YEAR_1_EPOCH_SECONDS, YEAR_10000_EPOCH_SECONDS - 1
    )
    return when(is_epoch, timestamp_add("SECOND", seconds, _unix_epoch()))


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a timestamp, or return null unless it strictly matches ``pattern``.

    Numeric patterns are matched with a regex. This rejects signs and extra digits, and is much
    cheaper than the date parser, which throws and catches an exception for every invalid value.
    """
    if numeric_pattern := compile_numeric_pattern(pattern):
        iso_text = regexp_replace(
            text, numeric_pattern.shape, numeric_pattern.iso_replacement
        )
        return when(
            text.rlike(numeric_pattern.shape), iso_text.try_cast("timestamp_ntz")
        )
    if not _get_pattern_letters(pattern) & ZONE_LETTERS:
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    return timestamp_add(
        "MICROSECOND", unix_micros(try_to_timestamp(text, lit(pattern))), _unix_epoch()
    )


def parse_timestamp(text: Column, patterns: Sequence[str]) -> Column:
    """Parse ``text`` as epoch seconds, falling back to each date pattern in order."""
    candidates = (parse_with_pattern(text, pattern) for pattern in patterns)
    return when(text.isNotNull(), coalesce(parse_epoch(text), *candidates))


def first_time(texts: Column, patterns: Sequence[str]) -> Column:
    """Return the first non-null ``parse_timestamp`` result for an array. Later elements are not parsed."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return aggregate(
        texts,
        null_timestamp,
        lambda acc, text: coalesce(acc, parse_timestamp(text, patterns)),
    )


def detect_timestamp_format(text: Column, patterns: Sequence[str]) -> Column:
    """Return the format that ``parse_timestamp`` uses for ``text``: ``epoch``, a date pattern, or null."""
    detected_format = when(parse_epoch(text).isNotNull(), EPOCH_FORMAT)
    for pattern in patterns:
        detected_format = detected_format.when(
            parse_with_pattern(text, pattern).isNotNull(), pattern
        )
    return detected_format
