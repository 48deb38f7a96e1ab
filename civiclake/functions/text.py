"""String expressions for normalizing labels and names, validating numbers and naming partitions."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    hll_sketch_agg,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from civiclake.schemas import CLOSED_STATUSES

# Match this before casting a string to double. The cast alone also accepts "NaN", "6.1d" and hexadecimal,
# and it throws and catches an exception for every non-numeric value.
DECIMAL_NUMBER = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8% and takes at most 16 kB.
SKETCH_BITS = 14


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def is_closed(status: Column) -> Column:
    """Check whether a status marks a request as closed; null for a null status."""
    return status.isin(*CLOSED_STATUSES)


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null strings into a mergeable HLL sketch, hashing them first as it would ignore ``''``."""
    return hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), SKETCH_BITS)


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent checksum; null if there are no rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.sum(row_hash.cast("decimal(28,0)")).cast("string")


def strip_accents(text: Column | str) -> Column:
    """Strip accents by applying NFD normalization and removing combining marks.

    Spark has no Unicode normalization, so a Python UDF processes each distinct value once per batch.
    """

    @arrow_udf(StringType())
    def strip_accents_udf(texts: pa.Array) -> pa.Array:
        def remove_combining_marks(value: str) -> str:
            return "".join(
                c
                for c in unicodedata.normalize("NFD", value)
                if unicodedata.category(c)[0] != "M"
            )

        encoded = texts.dictionary_encode()
        return pa.array(
            map(remove_combining_marks, encoded.dictionary.to_pylist()), texts.type
        ).take(encoded.indices)

    return strip_accents_udf(text)


def file_stem(filename: Column | str) -> Column:
    """Return the file name up to its first dot, which identifies the source feed."""
    return substring_index(filename, ".", 1)


def to_partition_name(value: Column) -> Column:
    """Encode ``value`` as a short ASCII partition directory name.

    Raw partition values do not round-trip: ``''`` is read back as null, ``'007'`` as 7, and
    long names exceed file system limits. Simple lowercase names are unchanged; all others become a
    readable prefix plus a hash. The original value must be stored in a non-partition column.
    """
    prefix = substring(regexp_replace(value, "[^A-Za-z0-9]+", "_"), 1, 40)
    return (
        when(value.isNull(), "~null")
        .when(value.rlike(r"\A[a-z][a-z0-9_-]{0,99}\z"), value)
        .otherwise(concat_ws("~", prefix, substring(sha2(value, 256), 1, 24)))
    )
