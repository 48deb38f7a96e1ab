"""Source-to-target mapping catalog from raw JSON paths to request fields.

Source systems rename and move their fields without notice. Handling this schema drift only requires
a new catalog entry, not a code change.
"""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from civiclake.schemas import TEXT_COLUMNS

TIMESTAMP_FIELD = "request_timestamp"
DATE_FORMAT = "date_format"
GEO = "geo"
LAT_LON = "lat,lon"
LON_LAT = "lon,lat"

# Some source systems send the location as a single string: "<neighborhood> - <commune>".
LOCATION_PATH = "localisation"
LOCATION_SEPARATOR = " - "
LOCATION_PARTS = ("neighborhood", "commune")

# Aliases for the text columns that are accepted in the "mappings" section of a catalog file.
FILE_TARGET_ALIASES = {
    "standard_id": "request_id",
    "standard_service": "category",
    "standard_status": "status",
    "standard_commune": "commune",
    "standard_neighborhood": "neighborhood",
}

# The dotted paths and date patterns of the known source systems, highest priority first.
DEFAULT_ENTRIES = {
    "request_id": ("event.id", "request_id", "id", "_id", "ref"),
    "category": (
        "event.payload.type",
        "type",
        "category",
        "type_demande",
        "service_type",
        "service",
    ),
    "status": ("status", "state", "statut"),
    "commune": (
        "event.payload.commune",
        "city",
        "localisation.commune",
        "location.commune",
    ),
    "neighborhood": (
        "event.payload.quartier",
        "district",
        "localisation.quartier",
        "district_name",
    ),
    TIMESTAMP_FIELD: (
        "event.timestamp",
        "date",
        "created_at",
        "date_creation",
        "date_signalement",
        "created",
    ),
    DATE_FORMAT: (
        "yyyy-MM-dd",
        "dd/MM/yyyy",
        "yyyy/MM/dd",
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "yyyy-MM-dd'T'HH:mm:ss",
    ),
    GEO: ("geo",),
}


class MappingRule(NamedTuple):
    """A source path or date pattern for a target field. The lowest priority number is tried first."""

    target_field: str
    priority: int
    entry: str
    axis_order: str | None = None


@dataclass(frozen=True)
class Catalog:
    """A single version of the mapping rules. Rules for unknown fields are ignored."""

    rules: tuple[MappingRule, ...]

    @classmethod
    def from_entries(
        cls, entries: dict[str, Iterable[str]], axis_order: str = LAT_LON
    ) -> "Catalog":
        """Build a catalog from each target field's entries, listed in priority order."""
        return cls(
            tuple(
                MappingRule(
                    target, priority, entry, axis_order if target == GEO else None
                )
                for target, target_entries in entries.items()
                for priority, entry in enumerate(target_entries, start=1)
            )
        )

    @classmethod
    def from_json(cls, text: str) -> "Catalog":
        """Parse a JSON catalog with a ``mappings`` section and optional ``date_config`` and ``geo_config``."""
        config = json.loads(text)
        date_config = config.get("date_config") or {}
        geo_config = config.get("geo_config") or {}
        axis_order = geo_config.get("format", LAT_LON)
        if axis_order not in (LAT_LON, LON_LAT):
            raise ValueError(
                f"geo_config.format must be {LAT_LON!r} or {LON_LAT!r}, not {axis_order!r}"
            )
        entries = {
            FILE_TARGET_ALIASES.get(name, name): paths
            for name, paths in config["mappings"].items()
        }
        entries[TIMESTAMP_FIELD] = date_config.get("source_fields", ())
        entries[DATE_FORMAT] = date_config.get("formats", ())
        entries[GEO] = geo_config.get("source_fields", ())
        return cls.from_entries(entries, axis_order)

    def rules_for(self, target: str) -> list[MappingRule]:
        """Return the rules for a target field in priority order."""
        return sorted(
            (rule for rule in self.rules if rule.target_field == target),
            key=lambda rule: rule.priority,
        )

    def entries(self, *targets: str) -> list[str]:
        """Return the entries for the given target fields, in priority order within each field."""
        return [rule.entry for target in targets for rule in self.rules_for(target)]

    @property
    def mapped_paths(self) -> list[str]:
        """The distinct source paths read during normalization."""
        return list(
            dict.fromkeys(
                [*self.entries(*TEXT_COLUMNS, TIMESTAMP_FIELD, GEO), LOCATION_PATH]
            )
        )

    @property
    def fingerprint(self) -> str:
        """A short content hash that changes whenever a rule changes."""
        serialized_rules = sorted(json.dumps(rule) for rule in self.rules)
        return hashlib.sha256("\n".join(serialized_rules).encode()).hexdigest()[:16]


DEFAULT_CATALOG = Catalog.from_entries(DEFAULT_ENTRIES)
