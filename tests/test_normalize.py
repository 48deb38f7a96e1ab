"""Tests for the normalization rules. All documents, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civiclake.catalog import (
    DATE_FORMAT,
    DEFAULT_CATALOG,
    DEFAULT_ENTRIES,
    GEO,
    Catalog,
    MappingRule,
)
from civiclake.functions.documents import END_MARKER
from civiclake.operators.fields import explode_document_fields
from civiclake.operators.normalize import classify_documents, normalize
from civiclake.quality.coverage import find_unparseable_dates
from civiclake.quality.parsing import resolve_path
from civiclake.quality.schema import infer_schema, profile_fields
from civiclake.schemas import SILVER_SCHEMA
from civiclake.sources.tables import read_catalog, read_catalog_file, read_table
from tests import brute_force
from tests.awkward import MALFORMED_DOCS, generate_edge_case_document
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

MIDNIGHT = datetime(2024, 3, 5)
TEN_AM = datetime(2024, 3, 5, 10)


def documents(spark, docs):
    texts = [json.dumps(doc) if isinstance(doc, dict) else doc for doc in docs]
    return make_df(spark, enumerate(texts), "record_id bigint, doc string")


def collect_normalized(spark, docs, columns, catalog=DEFAULT_CATALOG):
    """Normalize the documents and return the selected columns in input order."""
    rows = (
        classify_documents(documents(spark, docs), catalog, keep=["record_id"])
        .orderBy("record_id")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_normalized_values(spark, key, columns, cases, catalog=DEFAULT_CATALOG):
    inputs = [value for value, _ in cases]
    assert (
        list(
            zip(
                inputs,
                collect_normalized(
                    spark,
                    [{"ref": 1, key: value} for value in inputs],
                    columns,
                    catalog,
                ),
            )
        )
        == cases
    )


def test_all_known_source_schemas_normalize_to_same_row(spark):
    location = {"commune": "Kara", "quartier": "Bè"}
    commune = {"commune": "Kara"}
    docs = [
        {
            "event": {
                "id": "1",
                "timestamp": 1709596800,
                "payload": {"type": "Eau", **location},
            }
        },
        {
            "request_id": "1",
            "type": "EAU",
            "city": "Kara",
            "district": "Bè",
            "date": "2024-03-05",
        },
        {
            "id": 1,
            "category": "eau",
            "location": commune,
            "district_name": "Bè",
            "created_at": "2024-03-05",
        },
        {
            "_id": "1",
            "type_demande": "Eau",
            "localisation": location,
            "date": "05/03/2024",
        },
        {
            "ref": "1",
            "service_type": "Eau",
            "localisation": "Bè - Kara",
            "date_signalement": "2024/03/05",
        },
        {
            "ref": "1",
            "service": "eau",
            "city": "Kara",
            "localisation": "Bè - X",
            "created": "2024-03-05T00:00:00",
        },
    ]
    expected = [("1", "eau", None, "Kara", "Bè", MIDNIGHT, None, None)] * len(docs)
    assert (
        collect_sorted_rows(normalize(documents(spark, docs), DEFAULT_CATALOG))
        == expected
    )


def test_first_scalar_alias_takes_precedence(spark):
    cases = [
        ("007", "007"),
        ("", ""),
        (7, "7"),
        (10**45, str(10**45)),
        (True, "true"),
        (None, "1"),
        ([2], "1"),
    ]
    cases += [
        ({"$oid": "ab"}, "1"),
        ('{"$oid":"ab"}', '{"$oid":"ab"}'),
        ("[2]", "[2]"),
        ('a"[', 'a"['),
    ]
    assert_normalized_values(spark, "request_id", ["request_id"], cases)


def test_paths_are_case_sensitive_and_traverse_only_objects(spark):
    docs = [
        {"ID": 1},
        {"event.id": 1},
        {"event": '{"id":1}'},
        {"event": [{"id": 1}]},
        '{"event":"\\u007b\\"id\\":1}"}',
    ]
    assert collect_normalized(spark, docs, ["reason"]) == ["missing_id"] * len(docs)


def test_lowercases_only_labels_and_preserves_whitespace(spark):
    doc = {
        "id": " A",
        "type": "ÉCLAIRAGE ",
        "state": "OPEN",
        "city": " KARA",
        "district": "BÈ",
    }
    columns = ["request_id", "category", "status", "commune", "neighborhood"]
    assert collect_normalized(spark, [doc], columns) == [
        (" A", "éclairage ", "open", " KARA", "BÈ")
    ]


def test_parses_location_text(spark):
    cases = [
        ("A - B - C", ("A", "B")),
        (" A  -  B ", ("A", "B")),
        ("A - ", ("A", "")),
        ("A-B", (None, None)),
    ]
    assert_normalized_values(
        spark,
        "localisation",
        ["neighborhood", "commune"],
        [*cases, ({"commune": "G - 1"}, (None, "G - 1"))],
    )


def test_parses_timestamps(spark):
    cases = [("1709632800", TEN_AM), (1709632800.9, TEN_AM), (" 1.7096328e9 ", TEN_AM)]
    cases += [(-1.5, datetime(1969, 12, 31, 23, 59, 59))]
    cases += [("20240305", datetime(1970, 8, 23, 6, 18, 25))]
    cases += [("2024-03-05T10:00:00.1", TEN_AM.replace(microsecond=100000))]
    cases += [
        (253402300799, datetime(9999, 12, 31, 23, 59, 59)),
        ("2018-11-04T00:30:00", datetime(2018, 11, 4, 0, 30)),
    ]
    unparseable = [
        1709632800000,
        10**30,
        "1e999",
        "NaN",
        True,
        "2024-03-05T10:00:00.1234567",
        "2024-03-05T10:00:00Z",
    ]
    unparseable += [
        "2024-03-05 10:00:00",
        "31/02/2024",
        "03/25/2024",
        "5/3/2024",
        " 2024-03-05",
        "0000-01-01",
        "",
    ]
    assert_normalized_values(
        spark,
        "date",
        ["request_timestamp"],
        cases + [(value, None) for value in unparseable],
    )


def test_epoch_seconds_are_truncated_not_rounded(spark):
    truncated = datetime(2023, 11, 14, 22, 13, 20)
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 12, 31, 23, 59, 59)
    nines = "9" * 60
    boundary_epochs = (
        "1700000000.999999999",
        f"1700000000{nines}e-60",
        f"+.001700000000{nines}E+12",
    )
    cases = [(text, truncated) for text in boundary_epochs]
    cases += [
        ("253402300799.99999", max_ts),
        (f"-62135596800.{nines}", min_ts),
        ("17e8", truncated),
        ("1700000000.", truncated),
    ]
    cases += [
        (text, datetime(1970, 1, 1))
        for text in (f"0.{nines}", f"-.{nines}", "0e99999999999", "1e-99999999999")
    ]
    assert_normalized_values(
        spark,
        "date",
        ["request_timestamp"],
        [*cases, ("253402300800.0", None), ("-62135596801.0", None)],
    )


def test_preserves_negative_zero(spark):
    docs = [
        '{"id":-0}',
        '{"event": {"id": -0 }, "a": [-0,1e-0]}',
        '{"note":"\\"", "id":":-0,"}',
    ]
    assert collect_normalized(spark, docs, ["request_id"]) == ["-0", "-0", ":-0,"]


def test_oversized_unmapped_fields_do_not_cause_rejection(spark):
    fields = [
        '"x":' + "[" * 1100 + "]" * 1100,
        '"x":' + "1" * 1100,
        f'"{"k" * 60_000}":1',
        f'"{"😀" * 30_000}" :{{}}',
    ]
    assert collect_normalized(
        spark, [f'{{{field},"id":1}}' for field in fields], ["request_id"]
    ) == ["1"] * len(fields)
    assert collect_normalized(
        spark, [f'{{"{"k" * 60_000}\\x":1,"id":1}}'], ["reason"]
    ) == ["malformed_json"]


def test_mapped_key_nested_over_1000_levels_is_quarantined(spark):
    docs = [
        '{"id":1,"event":' + "[" * depth + "]" * depth + "}" for depth in (1000, 1001)
    ]
    assert collect_normalized(spark, docs, ["reason"]) == [None, "malformed_json"]


def test_unparseable_timestamp_falls_back_to_next_path(spark):
    doc = {"id": 1, "date": "soon", "created_at": "2024-03-05", "created": 1709632800}
    assert collect_normalized(spark, [doc], ["request_timestamp"]) == [MIDNIGHT]


def test_supports_spark_datetime_patterns_and_ignores_invalid_ones(spark):
    patterns = ["bogus", "yyyy-ww", "yyyy'T", ""]
    patterns += [
        "d MMM yyyy",
        "yyyy-MM-dd'T'HH:mmXXX",
        "yyyyMMddHHmmss",
        "dd''MM''yyyy",
    ]
    catalog = Catalog.from_entries(DEFAULT_ENTRIES | {DATE_FORMAT: patterns})
    cases = [("5 Mar 2024", MIDNIGHT), ("2024-03-05T12:00+02:00", TEN_AM)]
    cases += [("20240305100000", TEN_AM), ("05'03'2024", MIDNIGHT)]
    assert_normalized_values(
        spark,
        "date",
        ["request_timestamp"],
        [*cases, ("", None), ("bogus", None)],
        catalog,
    )


def test_parses_coordinates(spark):
    cases = [
        ("90,-180", (90, -180)),
        ("6.1,181", (6.1, None)),
        ("abc,1.2", (None, 1.2)),
        ("6.1,", (6.1, None)),
    ]
    cases += [("6,13,1,22", (6, 13)), (" 6.2 ,\t1e-1 ", (6.2, 0.1)), ("0,0", (0, 0))]
    invalid = ["NaN,Infinity", "6.1;1.2", "6.1d,0x1p1", [6.1, 1.2], 6.1]
    assert_normalized_values(
        spark,
        "geo",
        ["latitude", "longitude"],
        cases + [(value, (None, None)) for value in invalid],
    )


def test_first_present_geo_field_is_used_even_if_invalid(spark):
    catalog = Catalog(
        (*DEFAULT_CATALOG.rules, MappingRule(GEO, 0, "position", "lon,lat"))
    )
    docs = [
        {"position": position, "geo": "1,2"} for position in ("100,6", "north side", {})
    ]
    assert collect_normalized(spark, docs, ["latitude", "longitude"], catalog) == [
        (6, 100),
        (None, None),
        (1, 2),
    ]


def test_both_parsers_require_exactly_one_json_object(spark):
    assert collect_normalized(spark, MALFORMED_DOCS, ["reason", "request_id"]) == [
        ("malformed_json", None)
    ] * len(MALFORMED_DOCS)
    assert explode_document_fields(documents(spark, MALFORMED_DOCS)).isEmpty()


def test_duplicate_json_key_is_allowed_and_counted_once(spark):
    docs = ['{"id":1,"id":2}']
    assert collect_normalized(spark, docs, ["request_id"]) == ["2"]
    conf_before = spark.conf.getAll
    assert collect_sorted_rows(
        profile_fields(documents(spark, docs), DEFAULT_CATALOG)
    ) == [("id", 1, 0, True)]
    assert collect_sorted_rows(infer_schema(documents(spark, docs))) == [
        ("id", "bigint", False)
    ]
    assert (
        spark.conf.getAll == conf_before
        and "spark.sql.variant.allowDuplicateKeys" not in conf_before
    )


def test_duplicate_timestamp_path_counts_document_once(spark):
    catalog = Catalog.from_entries(
        DEFAULT_ENTRIES | {"request_timestamp": ["date", "created", "date"]}
    )
    result = find_unparseable_dates(documents(spark, [{"date": "soon"}]), catalog)
    assert collect_sorted_rows(result) == [("date", "aaaa", 1, 1, "soon")]


def test_unmapped_columns_keep_their_schema_types(spark):
    result = normalize(
        documents(spark, [{"id": 1, "type": "x"}]),
        Catalog.from_entries({"request_id": ["id"]}),
    )
    assert ", ".join(map(" ".join, result.dtypes)) == SILVER_SCHEMA
    assert collect_sorted_rows(result) == [("1", *[None] * 7)]


def test_any_key_can_be_an_alias(spark):
    paths = ["ID", "id", "it's `odd`.${x}", "[0].{a}", "a.b.c.d.e"]
    docs = [
        {"ID": 0, "id": 9},
        {"id": 1},
        {"it's `odd`": {"${x}": 2}},
        {"[0]": {"{a}": 3}},
    ]
    docs.append({"a": {"b": {"c": {"d": {"e": 4}}}}})
    assert collect_normalized(
        spark, docs, ["request_id"], Catalog.from_entries({"request_id": paths})
    ) == list("01234")


def test_normalizes_with_catalog_from_file(spark, tmp_path):
    sections = {
        "mappings": {"standard_id": ["no"], "category": ["kind"]},
        "date_config": {"source_fields": ["on"], "formats": ["dd.MM.yyyy"]},
        "geo_config": {"source_fields": ["at"], "format": "lon,lat"},
    }
    (tmp_path / "catalog.json").write_text(json.dumps(sections))
    catalog = read_catalog_file(spark, str(tmp_path / "catalog.json"))
    result = normalize(
        documents(spark, [{"no": 1, "kind": "Eau", "on": "05.03.2024", "at": "1,6"}]),
        catalog,
    )
    assert collect_sorted_rows(result) == [
        ("1", "eau", None, None, None, MIDNIGHT, 6, 1)
    ]


def test_unknown_catalog_edition_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="no edition 'typo'"):
        read_catalog(spark, awkward_dir, "typo")


def test_documents_are_parsed_once_without_shuffle_or_python_udf(spark, sample_dir):
    silver = normalize(
        read_table(spark, sample_dir, "bronze_documents"), DEFAULT_CATALOG
    )
    plan = physical_plan(silver.filter("commune = 'Kara'"))
    assert plan.count(f"from_json(StructField({END_MARKER},") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<doc:string>" in plan


def test_infers_schema_at_any_depth(spark):
    nested_docs = ['{"a":' * 13 + leaf + "}" * 13 for leaf in ("1", "1.0")]
    inferred = {
        path: dtype
        for path, dtype, _ in collect_sorted_rows(
            infer_schema(documents(spark, nested_docs))
        )
    }
    assert inferred == {".".join("a" * depth): "struct" for depth in range(1, 13)} | {
        ".".join("a" * 13): "double"
    }


def assert_matches_reference(spark, docs):
    expected = filter(
        None, (brute_force.to_silver_row(doc, DEFAULT_CATALOG) for doc in docs)
    )
    assert_same_rows(normalize(documents(spark, docs), DEFAULT_CATALOG), expected)


def test_corrupted_documents_match_reference(spark):
    rng, docs = random.Random(3), []
    for _ in range(20_000):
        doc = generate_edge_case_document(rng) or "{}"
        offset = rng.randrange(len(doc))
        docs.append(
            doc[:offset]
            + rng.choice(['"', "\\", "{", "}", "[", "]", ",", ":", " ", ""])
            + doc[offset:]
        )
    assert_matches_reference(spark, docs)


KEYS = st.sampled_from(
    sorted({key for path in DEFAULT_CATALOG.mapped_paths for key in path.split(".")})
)
TEXTS = st.text('09-/T:., "\\{}[]eÉ😀\n', max_size=12) | st.datetimes().map(
    datetime.isoformat
)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=4),
    max_leaves=6,
)
OBJECTS = st.dictionaries(KEYS, VALUES, min_size=4, max_size=10).map(json.dumps)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(OBJECTS | TEXTS, min_size=25, max_size=40))
def test_generated_documents_match_reference(spark, docs):
    assert_matches_reference(spark, docs)


def test_resolve_path_returns_all_present_values(spark, data_dir):
    def canonicalize(text):
        return (
            repr(float(text))
            if brute_force.NUMBER_PATTERN.fullmatch(text) and "." in text
            else text
        )

    paths = read_catalog(spark, data_dir).mapped_paths
    expected = []
    for record_id, doc in collect_sorted_rows(
        run_sql(data_dir, "SELECT record_id, doc FROM bronze_documents")
    ):
        parsed = brute_force.parse_object(doc)
        path_values = (
            (path, brute_force.get_value_at_path(parsed, path)) for path in paths
        )
        expected += [
            (record_id, path, canonicalize(value))
            for path, value in path_values
            if value is not None
        ]
    assert_same_rows(
        [
            (*key, canonicalize(value))
            for *key, value in collect_sorted_rows(resolve_path(spark, data_dir))
        ],
        expected,
    )
