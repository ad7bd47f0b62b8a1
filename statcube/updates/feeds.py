"""Parse RSS update feeds and extract the datasets they announce.

A poll is a row with `poll_id`, `polled_at` and the raw feed XML in `body`.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import evaluate_once, let
from statcube.functions.text import (
    regexp_extract_or_null,
    null_if_empty,
    empty_if_null,
    trimmed,
)
from statcube.session import prepare_python_workers

FEED_SCHEMA = """
    channel array<struct<
        item array<struct<title array<string>, link array<string>, pubDate array<string>>>
    >>,
    unreadable string
"""
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# A title starts with the dataset ID and a dash; a link ends with the dataset ID.
_TITLE_ID_PATTERN = r"\A([A-Z0-9_]+)\p{IsWhite_Space}+-"
_LINK_ID_PATTERN = r"(?:\A|/)([A-Z0-9_]+)\z"

_COMMENT_OR_INSTRUCTION_PATTERN = r"<!--.*?-->|<\?.*?\?>"
_ENDS_WITH_ROOT_PATTERN = rf"""(?sx) \A
    (?: [^<]++ | {_COMMENT_OR_INSTRUCTION_PATTERN} | <! )*+
    < (?<root> [^\s/>]++ )
    (?: [^<]++ | {_COMMENT_OR_INSTRUCTION_PATTERN} | <!\[CDATA\[.*?\]\]> | <(?! /\k<root>\s*> ) )*+
    (?: </[^>]*> (?: \s++ | {_COMMENT_OR_INSTRUCTION_PATTERN} )*+ )? \z
"""
# Match tags outside CDATA sections that differ from a schema element name only by case.
_ELEMENT_NAME_PATTERN = r"(?:channel|item|title|link|pubDate)(?=[\s/>])"
_MISCASED_TAG_PATTERN = rf"(?s)(<!\[CDATA\[.*?\]\]>)|(</?)(?!{_ELEMENT_NAME_PATTERN})((?i){_ELEMENT_NAME_PATTERN})"


def parse_feed_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll into an `items` array, which is null if the body is missing or malformed."""

    def extract_items(feed: Column) -> Column:
        channel_items = F.flatten(F.array_compact(feed["channel"]["item"]))
        return F.when(
            F.isnull(feed["unreadable"]), F.coalesce(channel_items, F.array())
        )

    prepare_python_workers(polls.sparkSession)
    declares_entities = F.col("body").contains("<!ENTITY")
    expanded = F.arrow_udf(_expand_entities, "string")(
        F.when(declares_entities, F.col("body"))
    )
    xml = F.when(declares_entities, expanded).otherwise(F.col("body"))
    xml_df = polls.withColumn(
        "items", evaluate_once(F.ltrim(xml, F.lit("\N{BYTE ORDER MARK}")))
    )
    # `from_xml` is case-insensitive, so double miscased tag names to stop them matching the schema.
    sanitized_xml = F.regexp_replace("items", _MISCASED_TAG_PATTERN, "$1$2$3$3")
    feed = F.from_xml(sanitized_xml, FEED_SCHEMA, _XML_OPTIONS)
    # It also stops at the end of the root element, so check for trailing content separately.
    ends_with_root = F.col("items").rlike(_ENDS_WITH_ROOT_PATTERN)
    return xml_df.withColumn(
        "items", evaluate_once(F.when(ends_with_root, let(feed, extract_items)))
    )


def explode_feed_items(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per item, extracting `dataset_id` from the title or, as fallback, the link."""
    title_id = regexp_extract_or_null("title", _TITLE_ID_PATTERN)
    link_id = regexp_extract_or_null("link", _LINK_ID_PATTERN)
    id_source = F.when(F.isnotnull(title_id), "title").when(
        F.isnotnull(link_id), "link"
    )
    return (
        parsed_polls.select(
            "poll_id", "polled_at", F.posexplode("items").alias("place", "item")
        )
        .select(
            "poll_id",
            "polled_at",
            (F.col("place") + 1).alias("item_no"),
            null_if_empty(trimmed(F.get("item.title", 0))).alias("title"),
            null_if_empty(trimmed(F.get("item.link", 0))).alias("link"),
            empty_if_null(trimmed(F.get("item.pubDate", 0))).alias("published"),
        )
        .withColumns(
            {"dataset_id": F.coalesce(title_id, link_id), "id_source": id_source}
        )
    )


def get_announced_datasets(parsed_polls: DataFrame) -> DataFrame:
    """Return each announced `dataset_id` with the timestamp of the latest poll containing it."""
    items = explode_feed_items(parsed_polls).filter(F.isnotnull("dataset_id"))
    return items.groupBy("dataset_id").agg(F.max("polled_at").alias("last_polled_at"))


def _expand_entities(bodies: pa.Array) -> pa.Array:
    """Expand internal XML entities, which `from_xml` does not support.

    External entities are never loaded. A feed that references one, or that exceeds the entity
    expansion limit, is treated as malformed.
    """

    def expand_body(body: str | None) -> str | None:
        try:
            return body and ElementTree.canonicalize(body)
        except ElementTree.ParseError:
            return None

    return pa.array(map(expand_body, bodies.to_pylist()), pa.string())
