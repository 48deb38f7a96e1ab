"""Brute-force, pure Python reference implementations used to verify the Spark jobs."""

import json
import math
import re
from datetime import datetime, timedelta

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
DATE_FORMAT_FIELDS = {
    "yyyy": "year",
    "MM": "month",
    "dd": "day",
    "HH": "hour",
    "mm": "minute",
    "ss": "second",
}


def parse_object(doc):
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(doc, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_value_at_path(document, path):
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    if document is None or isinstance(document, dict | list):
        return None
    # UTF-8 cannot encode an unpaired surrogate, so it is replaced with a question mark.
    return (
        document.encode(errors="replace").decode()
        if isinstance(document, str)
        else json.dumps(document)
    )


def parse_timestamp(text, patterns):
    if NUMBER_PATTERN.fullmatch(text):
        try:
            return datetime(1970, 1, 1) + timedelta(seconds=math.trunc(float(text)))
        except OverflowError:
            pass
    for pattern in patterns:
        regex = re.escape(pattern.replace("'", ""))
        regex = re.sub(
            "|".join(DATE_FORMAT_FIELDS),
            lambda field: f"(?P<{DATE_FORMAT_FIELDS[field[0]]}>[0-9]{{{len(field[0])}}})",
            regex,
        )
        if match := re.fullmatch(
            regex.replace("SSSSSS", "(?P<microsecond>[0-9]{1,6})"), text
        ):
            parts = {
                name: int(digits.ljust(6, "0") if name == "microsecond" else digits)
                for name, digits in match.groupdict().items()
            }
            try:
                return datetime(**parts)
            except ValueError:
                pass
    return None


def to_silver_row(doc, catalog):
    """Normalize a document into the eight silver columns, or return ``None`` if it is rejected."""
    document = parse_object(doc)

    def get_candidates(target):
        extracted = (
            (get_value_at_path(document, rule.entry), rule)
            for rule in catalog.rules_for(target)
        )
        return [(value, rule) for value, rule in extracted if value is not None]

    def coalesce(target, default=None):
        return next((value for value, _ in get_candidates(target)), default)

    if coalesce("request_id") is None:
        return None
    location_parts = [
        part.strip(" ")
        for part in (get_value_at_path(document, "localisation") or "").split(" - ")
    ]
    neighborhood, commune = (
        location_parts[:2] if len(location_parts) > 1 else (None, None)
    )
    timestamps = (
        parse_timestamp(text, catalog.entries("date_format"))
        for text, _ in get_candidates("request_timestamp")
    )
    coords = [None, None]
    for text, rule in get_candidates("geo")[:1]:
        coord_parts = text.split(",")[:2][:: -1 if rule.axis_order == "lon,lat" else 1]
        for index, limit in enumerate((90, 180) if "," in text else ()):
            if (
                NUMBER_PATTERN.fullmatch(coord_parts[index])
                and abs(float(coord_parts[index])) <= limit
            ):
                coords[index] = float(coord_parts[index])
    labels = [
        label and label.lower() for label in (coalesce("category"), coalesce("status"))
    ]
    location = coalesce("commune", commune), coalesce("neighborhood", neighborhood)
    return (
        coalesce("request_id"),
        *labels,
        *location,
        next(filter(None, timestamps), None),
        *coords,
    )


def find_connected_components(edges):
    """Return the connected components of a graph as a set of frozensets."""
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
