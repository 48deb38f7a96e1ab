"""Generators for small edge-case input tables. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from civiclake.catalog import (
    DATE_FORMAT,
    DEFAULT_CATALOG,
    DEFAULT_ENTRIES,
    GEO,
    Catalog,
    MappingRule,
)
from civiclake.functions.documents import END_MARKER
from tests.helpers import write_tables

COMMUNES = [
    None,
    "",
    " ",
    "007",
    "7",
    "Aného",
    "Aného",
    "ANÉHO",
    " aneho",
    "a/b",
    "l'Île - Est",
    "%41",
    "é" * 100,
]
NEIGHBORHOODS = [
    None,
    "",
    " ",
    "a",
    "b",
    "ab",
    "ba",
    "Bè",
    "be",
    "Tokoin",
    "tokoin ",
    "Tokon",
    "Tokan",
    "Otkoin",
    "😀a",
]
CATEGORIES = [
    None,
    "",
    "waste",
    "waste",
    "waste",
    "Waste ",
    "lighting",
    "éclairage",
    "éclairage",
    "￿",
    "😀",
]
STATUSES = [None, "", "open", "open", "ouvert", "closed", "fermé", "CLOSED", "reopened"]
EDGE_CASE_IDS = ["", "007", "7", "r", "R", "é" * 50]
EXTREME_TIMESTAMPS = [
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2052, 2, 29),
    datetime(1500, 3, 1),
]
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 6, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1, 23),
    datetime(2025, 12, 25),
]
EDGE_CASE_COORDINATES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    90.0,
    -180.0,
    90.0001,
    1e-5,
    1e300,
]
BASE_POINTS = [
    (6.2, 1.25),
    (6.2, 1.25),
    (6.17, 1.28),
    (1.25, 6.2),
    (0.0, 0.0),
    (89.9997, 20.0),
    (-16.8, 179.9998),
]

MALFORMED_DOCS = [
    *(
        None,
        "",
        "  ",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"id":1}]',
        "<html></html>",
        '{"id":1',
        '{"id":1}}',
        '{"id":1}]',
    ),
    *(
        '{"id":1} junk',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1},"ref":2',
        "{'id':1}",
        '{"id":1,}',
        "{id:1}",
    ),
    *(
        '{"id":01}',
        '{"id":NaN}',
        '{"id":"a\tb"}',
        '{"id":1,"note":"\\x"}',
        '{"id":1,"note":[1,,2]}',
        '﻿{"id":1}',
    ),
    f'{{"id":1}},{{"{END_MARKER}":""}}',
    *(
        '{"id":7},{"civiclake end of text":""}]} junk',
        '{"id":7}],"values":[{"id":8}',
        '{"id":1,-0:2}',
        '{"id":--0}',
    ),
]
EDGE_CASE_FILES = [
    None,
    None,
    "",
    "\r\n",
    '[null, 1, "{}", []]',
    '[{"id":1}] x',
    '[{"id":1},]',
]
EDGE_CASE_VALUES = [None, "", True, False, 0, -7, 2**63, [], ["a"], {}, {"$oid": "ab"}]
EDGE_CASE_VALUES += ['{"id":"x"}', "[1]", 'say "[hi]"', "1"]
DATES = [
    *(
        "2026-02-03",
        "03/02/2026",
        "2026/02/03",
        "2026-02-03T10:00:00",
        "2026-02-03T10:00:00.12",
        "2018-11-04T00:30:00",
    ),
    *(
        "2026-02-03 10:00:00",
        "2026-02-03T10:00:00Z",
        "2026-02-03T24:00:00",
        "31/02/2026",
        "3/2/2026",
        "0000-01-01",
    ),
    *(
        " 2026-02-03",
        "2026-02-03\n",
        "+02026-02-03",
        "20260203",
        " 1770000000.9 ",
        "1.77e9",
        "NaN",
        "1d",
        "1582-10-10",
    ),
    *(
        1770000000,
        1770000000000,
        -1.5,
        253402300799,
        253402300800,
        -62135596800,
        -62135596801,
        "soon",
    ),
]
POSITIONS = ["6.1,1.2", " 6.1 ,\t1.2 ", "95,1.2", "6,13,1,22", "6.1", "6.1,"]
POSITIONS += ["NaN,Infinity", "6.1d,1e2", "-0.0,0", "0,0"]
LOCATIONS = [
    "Bè - Aného",
    " A  -  B ",
    "A - B - C",
    "A - ",
    " - ",
    "A-B",
    '{"commune":"A - B"}',
]
FILENAMES = [
    "a.1.json",
    "a.2.json",
    "a.jsonl",
    "A.json",
    "_x.json",
    ".json",
    "../up.json",
    "é *?.jsonl",
    "a%41+b:c",
]
FILENAMES += ["plain", "x.json.gz", "y._COPYING_", "", "é" * 150 + ".jsonl"]


def _generate_request(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(BASE_POINTS)
    if rng.random() < 0.7:
        latitude = min(90.0, latitude + rng.uniform(-0.0006, 0.0006))
        longitude = (
            longitude
            + rng.uniform(-0.0006, 0.0006) * (1e5 if latitude > 89 else 1)
            + 180
        ) % 360 - 180
    elif rng.random() < 0.5:
        latitude = 6.2 + rng.gauss(0, 0.02)
        longitude = 1.25 + rng.gauss(0, 0.02)
    typical_timestamp = datetime(2025, 5, 28) + timedelta(
        hours=6 * rng.randrange(30), microseconds=rng.randrange(2)
    )
    return {
        "request_id": rng.choice(
            ["0", rng.choice(EDGE_CASE_IDS), *[f"r{rng.randrange(500)}"] * 3]
        ),
        "category": rng.choice(CATEGORIES),
        "status": rng.choice(STATUSES),
        "commune": rng.choice(COMMUNES + ["Aného"] * 8),
        "neighborhood": rng.choice(NEIGHBORHOODS + ["Bè"] * 8),
        "request_timestamp": (
            rng.choice(EXTREME_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
            if rng.random() < 0.2
            else typical_timestamp
        ),
        "latitude": (
            rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.1 else latitude
        ),
        "longitude": (
            rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.1 else longitude
        ),
    }


def _generate_requests(rng: random.Random, count: int) -> list[dict]:
    """Generate request rows, many of which duplicate the previous row or differ from it in one column."""
    rows = [dict.fromkeys(_generate_request(rng)) | {"request_id": "all null"}] * 2
    while len(rows) < count:
        new_row = _generate_request(rng)
        column = rng.choice(list(rows[-1]))
        rows.append(
            rng.choice(
                [new_row, new_row, rows[-1], rows[-1] | {column: new_row[column]}]
            )
        )
    return rows


def generate_edge_case_document(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_DOCS)
    values_by_target = {
        "request_id": ["0", "0", "007", 7, f"r{rng.randrange(200)}", "x" * 51],
        "category": [*CATEGORIES, "ÉCLAIRAGE"],
        "status": STATUSES,
        "commune": COMMUNES,
        "neighborhood": NEIGHBORHOODS,
        "request_timestamp": DATES,
        "geo": POSITIONS,
    }
    fields = [
        (path, values_by_target[target])
        for target in values_by_target
        for path in DEFAULT_ENTRIES[target]
    ]
    fields += [
        ("localisation", LOCATIONS),
        ("geo", POSITIONS),
        ("position", POSITIONS),
        ("ticket_no", ["t1"]),
    ]
    fields += [
        ("City", COMMUNES),
        ("ville", COMMUNES),
        ("_id.$oid", ["ab12"]),
        ("a.b.c.d.e.f.g", [1, 1.0]),
        ("", [1]),
    ]
    fields += [
        ("description", ["Bin is full", "BIN IS FULL", "lamp is out", "12", "!"]),
        ("event", ["x"]),
    ]
    document = (
        {"a.b": 1, "big": 2**63, "n": -(2**63), "x": 1.0, "void": None}
        if rng.random() < 0.1
        else {}
    )
    for path, values in rng.sample(fields, rng.randrange(14)):
        *parents, key = path.split(".")
        node = document
        for parent in parents:
            if not isinstance(node.get(parent), dict):
                node[parent] = {}
            node = node[parent]
        node[key] = json.loads(
            json.dumps(rng.choice(EDGE_CASE_VALUES if rng.random() < 0.15 else values))
        )
    return rng.choice(["", " \t"]) + json.dumps(
        document, ensure_ascii=rng.random() < 0.5
    )


def _generate_file_text(rng: random.Random, filename: str) -> str | None:
    if rng.random() < 0.3:
        return rng.choice([*MALFORMED_DOCS, *EDGE_CASE_FILES])
    docs = [generate_edge_case_document(rng) or "" for _ in range(rng.randrange(1, 8))]
    if filename.endswith(".jsonl") or rng.random() < 0.1:
        return rng.choice(["\n", "\r\n", "\n \n"]).join(docs) + rng.choice(["", "\n"])
    return "[\n" + ",\n".join(docs) + "\n]"


def _build_catalog_rules() -> list[tuple]:
    overrides = {
        "request_id": ("ticket_no", "_id.$oid", *DEFAULT_ENTRIES["request_id"][1:]),
        "commune": ("City", *DEFAULT_ENTRIES["commune"], "ville"),
        DATE_FORMAT: (
            *DEFAULT_ENTRIES[DATE_FORMAT],
            "yyyy-MM-dd HH:mm:ss",
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ),
        "unknown": ("x",),
    }
    rules_by_edition = {
        "current": DEFAULT_CATALOG.rules,
        "proposed": (
            *Catalog.from_entries(DEFAULT_ENTRIES | overrides).rules,
            MappingRule(GEO, 0, "position", "lon,lat"),
        ),
        "minimal": Catalog.from_entries({"category": ["type"]}).rules,
    }
    return [
        (edition, *rule)
        for edition, rules in rules_by_edition.items()
        for rule in reversed(rules)
    ]


def write_edge_case_tables(folder, seed: int = 1) -> str:
    rng = random.Random(seed)
    oversized_rows = [
        {"request_id": "é" * 51, "commune": "😀" * 101},
        {"request_id": "r1", "status": "s" * 50 + " "},
    ]
    silver = _generate_requests(rng, 900) + oversized_rows * 2
    load_times = [
        datetime(2025, 5, 30, 1) + timedelta(days=days**2, hours=hours)
        for days in range(15)
        for hours in (0, 22)
    ]
    served = [
        row | {"id": 3 * i - 30, "ingested_at": rng.choice(load_times[i // 60 :][:6])}
        for i, row in enumerate(_generate_requests(rng, 1500))
    ]
    coords = [*EDGE_CASE_COORDINATES, 6.5]
    timestamps = [None, *load_times[:2]]
    updates = [
        (
            i,
            rng.randrange(200),
            rng.choice(coords),
            rng.choice(coords),
            rng.choice(timestamps),
        )
        for i in range(200)
    ]
    docs = [generate_edge_case_document(rng) for _ in range(900)]
    bronze = [
        (7 * i - 70, rng.choice(FILENAMES), date(2026, 2, rng.randrange(2, 6)), doc)
        for i, doc in enumerate(docs + docs[:100])
    ]
    bronze += [
        (-1000 - i, "broken.json", date(2026, 2, 1), doc)
        for i, doc in enumerate(MALFORMED_DOCS)
    ]
    uploads = [
        (
            upload_id,
            filename,
            date(2026, 3, rng.randrange(1, 4)),
            _generate_file_text(rng, filename),
        )
        for upload_id, filename in enumerate(rng.choices(FILENAMES, k=70), start=-3)
    ]
    statuses = ["loaded", "LOADED", "failed", "running", None]
    counts = [None, 0, 1, 2, 2**31 - 1]
    load_log = [
        (
            5 * i,
            rng.choice("ab"),
            filename,
            statuses[i % 5],
            *rng.choices(counts, k=3),
            None,
            rng.choice(timestamps),
        )
        for i, filename in enumerate(
            FILENAMES[:8] + [f"gone{number}.json" for number in range(30)]
        )
    ]
    return write_tables(
        folder,
        landing_files=[*uploads, (100, "late.json", date(2026, 3, 9), None)],
        bronze_documents=bronze,
        mapping_catalog=_build_catalog_rules(),
        silver_requests=silver,
        silver_previous=silver[100:]
        + _generate_requests(rng, 100)
        + [{"request_id": "old", "commune": "gone"}],
        served_requests=rng.sample(served, len(served)),
        coordinate_updates=updates + updates[:20],
        load_log=load_log,
    )
