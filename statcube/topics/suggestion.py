"""Suggest a topic for a dataset based on its title.

The model is a set of term-to-topic rules, one per term, learned from the titles of assigned
datasets and from the topic names. A title is classified by a weighted vote of its terms. Each term
maps to a single topic, so applying the rules is a lookup join that never fans out across topics,
however common a term is.

Terms are a title's unigrams and bigrams, its subject (the text before " by ") and the full title.
Breakdowns such as "sex" appear under all topics, so subject terms get a higher weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, let
from statcube.functions.text import null_if_blank, empty_if_null, trimmed
from statcube.operators.joins import lookup_join
from statcube.operators.ordering import deduplicate
from statcube.session import materialize
from statcube.star.conventions import table_name
from statcube.star.marts import listed_tables
from statcube.topics.grouping import has_dataset_id, extract_subject

# Vote weights for a full subject or title, a subject n-gram, and a title n-gram.
_WHOLE_VOTE = 4.0
_SUBJECT_VOTE = 0.75
_TITLE_VOTE = 0.25


def suggest_topics(details: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per tracked dataset without a topic, with a suggestion based on its title.

    `suggested_topic` is null if the dataset shares no term with any topic.
    """
    titles = materialize(get_tracked_titles(details))
    topic_tables = materialize(listed_tables(listings).distinct())
    assigned = lookup_join(topic_tables, titles, "table_name").select(
        "group_name", "label"
    )
    topic_names = topic_tables.select(
        "group_name", F.col("group_name").alias("label")
    ).distinct()
    unassigned = titles.join(
        topic_tables.select("table_name").distinct(), "table_name", "anti"
    )
    deduped = deduplicate(
        unassigned, ["table_name"], [F.isnull("label"), "label", "dataset_id"]
    )
    suggestions = apply_rules(
        unassigned, learn_rules(assigned.unionByName(topic_names))
    )
    return deduped.join(suggestions, "table_name", "left").drop("table_name")


def get_tracked_titles(details: DataFrame) -> DataFrame:
    """Return the distinct `label` values of each tracked dataset, regardless of line order."""
    titles = details.filter(has_dataset_id()).select(
        trimmed("dataset_id").alias("dataset_id"), null_if_blank("label").alias("label")
    )
    return titles.distinct().withColumn("table_name", table_name("dataset_id"))


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most frequent topic and its `precision` for each term in the examples' `label`.

    Precision is smoothed by adding one to the denominator, so a term seen once does not score 1.0.
    """
    terms = F.array_distinct(_extract_terms()["term"])
    topic_terms = examples.select("group_name", F.explode(terms).alias("term"))
    top_topic = F.min(F.struct(-F.col("count"), "group_name"))
    return (
        topic_terms.groupBy("term", "group_name")
        .count()
        .groupBy("term")
        .agg(
            top_topic["group_name"].alias("group_name"),
            (F.max("count") / (F.sum("count") + 1)).alias("precision"),
        )
    )


def apply_rules(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each table's `suggested_topic`, with its strongest rule's `evidence` and `confidence`.

    Votes are weighted by squared precision, so one distinctive term outweighs many ambiguous ones.
    """
    terms = titles.select("table_name", F.inline(_extract_terms()))
    strongest_rule = F.max(F.struct("precision", "term"))
    scores = (
        lookup_join(terms, rules, "term")
        .groupBy("table_name", F.col("group_name").alias("suggested_topic"))
        .agg(
            F.round(F.sum(F.col("vote") * F.pow("precision", 2)), 9).alias("score"),
            strongest_rule["precision"].alias("confidence"),
            strongest_rule["term"].alias("evidence"),
        )
    )
    return deduplicate(
        scores, ["table_name"], [F.desc("score"), "suggested_topic"]
    ).drop("score")


def _extract_terms() -> Column:
    """Extract an array of (`term`, `vote`) structs from `label`. Terms may repeat."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))
        )
        return F.array_union(words, F.array_compact(bigrams))

    def add_weight(terms: Column, weight: float) -> Column:
        return F.transform(
            terms, lambda t: F.struct(t.alias("term"), F.lit(weight).alias("vote"))
        )

    title = _tokenize("label")
    subject = _tokenize(extract_subject("label"))
    full_phrases = F.array_remove(
        F.array(F.array_join(subject, " "), F.array_join(title, " ")), ""
    )
    return F.concat(
        add_weight(full_phrases, _WHOLE_VOTE),
        add_weight(let(subject, add_bigrams), _SUBJECT_VOTE),
        add_weight(let(title, add_bigrams), _TITLE_VOTE),
    )


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.lower(empty_if_null(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
