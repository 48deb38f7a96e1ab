"""Extract the main text of web pages using per-host consensus on the DOM path.

Pages on the same host share a few templates. Each page scores its containers and votes for the path of
the top-scoring one, in both exact and generalised form. Spark aggregates the votes per host, and every
page is then parsed again and extracted at its host's consensus paths. This handles pages where a short
article is outscored by other content.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    trim,
)
from xxhash import xxh3_64_intdigest

from civiclake.llm.corpus import text_or_empty
from civiclake.llm.markup import Container, ParsedPage, parse_page
from civiclake.llm.tasks import map_slices
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import materialize_as_parquet

# Weight applied to text per level of container nesting, so that wrappers score lower than their content.
DECAY = 0.5

# Score multipliers for an ``article`` element (whose text is not decayed) and for a container with an article-like name.
ARTICLE_BONUS = 3.0
NAME_BONUS = 2.0

# A consensus path needs this share of its host's votes, which caps a host at ten paths. One vote is never enough.
MIN_VOTE_SHARE = 0.2
MIN_VOTES = 2


@dataclass(slots=True)
class CandidateRegion:
    """A candidate article: a single container, or sibling containers of the same class in reverse document order.

    ``paths`` holds the hashes of its exact and generalised tag-and-class paths.
    """

    paths: tuple[int, int]
    parts: list[Container] = field(default_factory=list)
    score: float = 0.0


def extract_main_text(pages: DataFrame, min_share: float = MIN_VOTE_SHARE) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the ``html``, and a ``by_consensus`` flag for each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded, and whitespace within and between blocks is collapsed to one space.

    A page falls back to its own top-scoring container if it matches none of its host's consensus paths, or
    if its URL is null or has no host. Null or empty HTML yields an empty string. Every row votes and gets a
    result, even with a null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    pages = pages.select(
        "page_id",
        col("url").cast("string").alias("url"),
        extract_host("url").alias("host"),
        html,
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts, by_consensus = zip(
            *map(main_text, batch["html"].to_pylist(), batch["paths"].to_pylist())
        )
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "by_consensus": by_consensus,
        }

    pages_with_paths = lookup_join(
        pages,
        find_consensus_paths(pages, min_share),
        ["host"],
        ["page_id", "url"],
        "left",
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_slices(
        pages_with_paths,
        extract_batch,
        f"page_id {id_type}, url string, text string, by_consensus boolean",
        "html",
    )


def extract_host(url_col: str) -> Column:
    """Return the lower-cased host of a URL without user info, port or ``www.``, or null if there is no host."""
    host = regexp_extract(
        lower(trim(url_col)),
        r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return nullif(host, lit(""))


def find_consensus_paths(
    pages: DataFrame, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return the hashes of the ``paths`` that meet the vote thresholds for each ``host``."""

    def vote_for_paths(batch: pa.RecordBatch) -> dict:
        regions_per_page = (
            rank_regions(parse_page(html)) for html in batch["html"].to_pylist()
        )
        paths = pa.array(
            [regions[0].paths if regions else () for regions in regions_per_page],
            pa.list_(pa.int64()),
        )
        return {"host": batch["host"], "paths": paths}

    pages_with_host = pages.filter("host IS NOT NULL").select("host", "html")
    page_votes = map_slices(
        pages_with_host, vote_for_paths, "host string, paths array<long>", "html"
    )
    path_votes = page_votes.select(
        "host", posexplode("paths").alias("form", "path")
    ).groupBy("host", "form", "path")
    path_votes = materialize_as_parquet(
        path_votes.agg(count("*").alias("votes")), "path-votes"
    )
    host_totals = (
        path_votes.filter("form = 0").groupBy("host").agg(F.sum("votes").alias("total"))
    )
    consensus_paths = lookup_join(
        path_votes.filter(col("votes") >= MIN_VOTES), host_totals, ["host"], ["path"]
    )
    consensus_paths = consensus_paths.filter(col("votes") >= min_share * col("total"))
    return consensus_paths.groupBy("host").agg(collect_set("path").alias("paths"))


def rank_regions(page: ParsedPage) -> list[CandidateRegion]:
    """Return the page's non-empty candidate regions, sorted by descending score."""
    paths = {None: (0, 1)}
    for container in page.containers:
        steps = zip(container.kind.steps, paths[container.parent])
        paths[container] = tuple(
            xxh3_64_intdigest(step.encode(), parent_hash) >> 1
            for step, parent_hash in steps
        )

    weighted_chars = defaultdict(float)
    total_chars = defaultdict(int)
    regions = {}
    for container in reversed(page.containers):
        weighted_chars[container] += container.own_chars
        total_chars[container] += container.own_chars
        weighted_chars[container.parent] += DECAY * weighted_chars[container]
        total_chars[container.parent] += total_chars[container]
        if not total_chars[container]:
            continue
        merge_siblings = (
            container.tag == "section" or container.kind.steps[0] != container.tag
        )
        region = regions.setdefault(
            (container.parent, paths[container]) if merge_siblings else container,
            CandidateRegion(paths[container]),
        )
        region.parts.append(container)
        if container.tag == "article":
            region.score += ARTICLE_BONUS * total_chars[container]
        else:
            region.score += weighted_chars[container] * (
                NAME_BONUS if container.kind.is_article_like else 1
            )
    return sorted(regions.values(), key=lambda region: -region.score)


def main_text(html: str, winners: Sequence[int] | None) -> tuple[str, bool]:
    """Return the best region's text, preferring the consensus paths in ``winners``, and whether one of them matched."""
    page = parse_page(html)
    regions = rank_regions(page)
    if not regions:
        return "", False
    matching_regions = [
        region
        for form in range(2)
        for region in regions
        if region.paths[form] in (winners or ())
    ]
    texts = map(page.text, reversed((matching_regions or regions)[0].parts))
    return " ".join(filter(None, texts)), bool(matching_regions)
