"""Synthetic test texts and helpers for building small tables from them."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version document row rest bytes start end starts ends bucket block count node component fingerprint first "
    "is_first words lines n_words kept limits level window shingle size ids n_tokens pre_token file salt other_doc_id "
    "host path paths section part place turns computed"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two WORDS",
    "It's  1234   o'clock,\n\n\nisn't it?  \t They'LL say so \n",
    "É é ÀÉ İstanbul ΟΔΟΣ ß ǅ e\u0301 \u0301a",
    "no\u00a0break  \u00a0x \u2003 y\u2028z \u0085 w \u3000 v  \u1680u",
    "日本語のテキスト  です 😀😀 👩\u200d👩\u200d👧 \U0001e5d0\U0001e5d1a",
    "a\x00b \x0b c \x0c d \x1c e  \x1f f \x7f",
    "end<|endoftext|>of  <|endoftext|>\n\n<|endoftext|> text <|startoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 3001,
    "ab" * 700 + " " * 300 + "=" * 500,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]))
    return (
        rows
        + [(100, generate_text(2, 60))] * 2
        + [
            (100, generate_text(3, 70)),
            (None, generate_text(4, 80)),
            (None, None),
            (-5, "last"),
        ]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows and add the ``CONFLICTING_COLUMNS``."""
    records = [(*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(spark.createDataFrame(records, schema))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order for comparison."""
    collected_rows = (
        rows.select(*columns or "*").collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(map(tuple, collected_rows), key=repr)


def run_sql(statement: str, **tables: DataFrame | list[dict]) -> list[tuple]:
    """Run a DuckDB query against the named tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, rows in tables.items():
            connection.register(
                name,
                (
                    rows.toArrow()
                    if isinstance(rows, DataFrame)
                    else pa.Table.from_pylist(rows)
                ),
            )
        return to_sorted_tuples(connection.sql(statement).fetchall())


def _make_word(word_id: int) -> str:
    syllables = []
    word_id += 30
    while word_id:
        word_id, digit = divmod(word_id, 30)
        syllables.append("bdklmn"[digit // 5] + "aeiou"[digit % 5])
    return "".join(syllables)
