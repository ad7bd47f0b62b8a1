"""Filter URLs by explicit rules and host reputation, using only built-in Spark functions.

Each host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's
prior is centred on its public suffix's rate, and the suffix's on the global rate of labelled pages.
The prior strength at each level is estimated from the data (empirical Bayes, method of moments).

A host is a single sample of its domain's hosts, regardless of its page count. Its counts are
therefore discounted when rolled up, and subtracted from its own prior (leave-one-out).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.operators.joins import LookupTable
from statcube.session import materialize

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn com.mx com.tr "
    "co.in co.jp co.kr co.nz co.za"
).split()
LEVELS = ("suffix", "domain", "host")

# Prior strength as a page pseudo-count: minimum, default when it cannot be estimated, and maximum.
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 100.0
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Level:
    """The posteriors (`name`, `bad_share`, `pages`) and prior strength for one hierarchy level."""

    posteriors: LookupTable
    prior_pages: float


@dataclass(frozen=True)
class ReputationModel:
    """The fitted levels, from suffix to host, and the global bad-page rate."""

    levels: Mapping[str, Level]
    bad_share: float
    compound_suffixes: Sequence[str]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL has no `://`."""
    return _extract_url_part(url, 2)


def fit_reputation(
    labelled_pages: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> ReputationModel:
    """Fit a reputation model on all labelled pages (`url`, boolean `bad`).

    Rows with a null label or no host are ignored, and duplicates are counted separately. Page
    counts are pre-aggregated by host before the shuffle.
    """
    counts = (
        labelled_pages.filter(F.col("bad").isNotNull())
        .groupBy(_normalize_host(url_host(F.col("url"))).alias("member"))
        .agg(F.count("*").alias("seen"), F.count_if("bad").alias("bad"))
        .filter(F.col("member") != "")
    )
    level_keys = _extract_host_levels(F.col("member"), compound_suffixes)
    level_stats = []
    for parent_key in (level_keys["domain"], level_keys["suffix"], F.lit("")):
        counts = materialize(counts.withColumn("name", parent_key))
        prior_strength = _estimate_prior_strength(counts)
        discount = (prior_strength + 1) / (prior_strength + F.col("seen"))
        discounted_counts = {
            f"{column}_up": F.col(column) * discount for column in ("seen", "bad")
        }
        level_stats.append(
            (counts := counts.withColumns(discounted_counts), prior_strength)
        )
        counts = counts.groupBy(F.col("name").alias("member")).agg(
            F.sum("seen_up").alias("seen"), F.sum("bad_up").alias("bad")
        )

    # Use a uniform prior for the global rate.
    parent_lookup = LookupTable.of(
        _compute_posteriors(counts, F.lit(0.5), 2.0), bad_share=F.max("bad_share")
    )
    global_rate = parent_lookup.measures["bad_share"] or 0.5
    levels = {}
    prior_mean = F.expr("(pages * bad_share - bad_up) / (pages - seen_up)")
    for level, (counts, prior_strength) in zip(LEVELS, reversed(level_stats)):
        parent_lookup = LookupTable.of(
            _compute_posteriors(
                parent_lookup.join(counts, "name"), prior_mean, prior_strength
            )
        )
        levels[level] = Level(parent_lookup, prior_strength)
    return ReputationModel(levels, global_rate, compound_suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Mapping[str, str] | None = None,
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `bad_share`, `bad_share_bound` and `verdict` for each `url`.

    `rules` maps a host and path prefix, like `example.com/en/`, to 'allow' or 'block'. Rules also
    apply to subdomains, and the longest match takes precedence. If none matches, a URL is blocked
    when its posterior bad-page rate minus `z_score` standard deviations exceeds `max_bad_share`.
    Unknown hosts fall back to the domain, suffix or global prior, in that order. The same applies
    to null or malformed URLs, whose host and path are empty. Duplicate rows are kept.
    """
    rules = rules or {}
    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    df = pages.select(
        F.struct("*").alias("page"),
        _normalize_host(host).alias("site"),
        F.lit(reputation.bad_share).alias("expected"),
    )
    for level, join_key in _extract_host_levels(
        F.col("site"), reputation.compound_suffixes
    ).items():
        df = df.select("page", "site", "expected", join_key.alias("name"))
        df = reputation.levels[level].posteriors.join(df, "name", "left")
        df = df.withColumn("expected", F.coalesce("bad_share", "expected"))

    rate = F.col("expected")
    pseudo_count = F.coalesce("pages", F.lit(reputation.levels["host"].prior_pages))
    lower_bound = F.greatest(
        rate - z_score * F.sqrt(rate * (1 - rate) / (pseudo_count + 1)), F.lit(0.0)
    )
    page = (
        F.col("page")
        .withField("bad_share", rate)
        .withField("bad_share_bound", lower_bound)
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    rule_verdicts = [
        F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()
    ]
    return (
        df.select(page.alias("page"))
        .select("page.*")
        .withColumns({"host": host, "path": path})
        .withColumn("rule", _match_longest_rule(rules))
        .withColumn("verdict", F.coalesce(*rule_verdicts, reputation_verdict))
    )


def _estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the prior's pseudo-count from the variance among members with the same parent.

    A beta prior with pseudo-count k implies an intraclass correlation of 1 / (k + 1) between pages
    of the same member, which is estimated by ANOVA.
    """
    parent_stats = counts.groupBy("name").agg(
        F.count("*").alias("members"),
        F.sum("seen").alias("seen"),
        F.sum("bad").alias("bad"),
        F.sum(F.pow("bad", 2) / F.col("seen")).alias("explained"),
        F.sum(F.pow("seen", 2)).alias("squared_sizes"),
    )
    [(ms_between, ms_within, group_size)] = (
        parent_stats.filter("members > 1")
        .selectExpr(
            "sum(explained - pow(bad, 2) / seen) / sum(members - 1)",
            "try_divide(sum(bad - explained), sum(seen - members))",
            "sum(seen - squared_sizes / seen) / sum(members - 1)",
        )
        .collect()
    )
    if ms_within is None:
        return _USUAL_PRIOR
    if ms_between <= ms_within:
        return _STRONGEST_PRIOR
    return min(
        max(group_size * ms_within / (ms_between - ms_within), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _compute_posteriors(
    counts: DataFrame, prior_mean: Column, prior_strength: float
) -> DataFrame:
    pseudo_count = prior_strength + F.col("seen")
    posterior_mean = (prior_strength * prior_mean + F.col("bad")) / pseudo_count
    return counts.select("member", posterior_mean, pseudo_count).toDF(
        "name", "bad_share", "pages"
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(slash + path), rule)
        )
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def _extract_host_levels(
    host: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a host's key at each level. An IP address is its own domain and has an empty suffix."""
    is_ip_address = host.rlike(r"\A(\[|[0-9.]+\z)")
    is_compound = F.substring_index(host, ".", -2).isin(*compound_suffixes)

    def get_last_labels(n: int) -> Column:
        compound, simple = (
            F.substring_index(host, ".", -count) for count in (n + 1, n)
        )
        return F.when(is_compound, compound).otherwise(simple)

    suffix = F.when(is_ip_address, "").otherwise(get_last_labels(1))
    domain = F.when(is_ip_address, host).otherwise(get_last_labels(2))
    return dict(zip(LEVELS, (suffix, domain, host)))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"(\.?:[0-9]*|\.)\z", "")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
