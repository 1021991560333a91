"""Extract URL aliases from web pages: canonical links and meta refresh redirects."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, regexp_extract_all

from tallystar.llm.workers import map_partitions

# Comments and scripts are matched only so that any tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*+[\d.]++\s*+[;,]\s*+(?:url\s*=\s*)?+["']?([^"']+)""", re.IGNORECASE
)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of each canonical or meta refresh tag.

    Tags are extracted in the JVM, so the full HTML is never sent to Python workers.
    """
    tags = regexp_extract_all("html", lit(_TAG_PATTERN), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    page_tags = pages.filter(isnotnull("url")).select(
        "url", explode(candidate_tags).alias("tag")
    )
    return map_partitions(
        page_tags, _resolve_targets, "url string, target string"
    ).filter(isnotnull("target"))


def _resolve_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = list(
            map(_parse_target_url, batch["url"].to_pylist(), batch["tag"].to_pylist())
        )
        yield pa.record_batch(
            {"url": batch["url"], "target": pa.array(targets, pa.string())}
        )


def _parse_target_url(url: str, tag: str) -> str | None:
    attributes = {
        name.lower(): html.unescape("".join(values)).strip()
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(tag))
    }
    reference = None
    if "canonical" in attributes.get("rel", "").lower().split():
        reference = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        match = _META_REFRESH_PATTERN.match(attributes.get("content", ""))
        reference = match and match[1].strip()
    try:
        return urljoin(url, reference) if reference else None
    except ValueError:
        return None  # Ignore malformed URLs.
