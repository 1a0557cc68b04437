"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

The rules and a list of blocked words determine the seed hosts, and `host_trust` propagates their
trust and distrust over the link graph extracted from the pages.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.host_trust import propagate_trust
from kerbstone.llm.text import text_or_empty
from kerbstone.operators.skew import HeavyKeys
from kerbstone.scratch import materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, online pharmacies, advertising or spam.
BLOCKED_WORDS = tuple(
    "casino poker bets betting adult porn xxx pills viagra ads spam".split()
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """Configuration for allowing and blocking URLs.

    A host is a blocked seed if its name contains one of `blocked_words` or the rules block most of
    its pages. Otherwise it is a trusted seed if the rules allow most of its pages. A page that
    matches no rule is blocked if its host is a blocked seed, or has a distrust score that is at
    least `min_distrust` and exceeds its trust score.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = BLOCKED_WORDS
    min_distrust: float = 0.1


def classify_urls(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    `pages` must have `page_id`, `url` and `html` columns. The longest matching rule applies, and
    block rules take precedence on a tie. A URL that is null or lacks `://` gets an empty host and
    path, is excluded from trust propagation, and is allowed. Null HTML has no links, and long HTML
    is not truncated. Duplicate rows and null ids pass through and add no links, other columns are
    ignored, and empty input returns an empty result.
    """
    classified = _with_verdicts(pages, policy)
    return classified.select(
        "page.page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def filter_allowed_pages(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all their original columns."""
    return (
        _with_verdicts(pages, policy).filter(F.col("verdict") == ALLOW).select("page.*")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct cross-host links as `source` and `target`, ignoring comments and scripts."""
    cleaned_html = F.regexp_replace(
        text_or_empty("html"), _COMMENT_OR_SCRIPT_PATTERN, ""
    )
    targets = F.array_distinct(
        F.regexp_extract_all(cleaned_html, F.lit(_LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            _extract_host().alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", _lower_ascii(F.col("target")))
        .filter((F.col("source") != "") & (F.col("source") != F.col("target")))
        .distinct()
    )


def _with_verdicts(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    path = F.regexp_extract(text_or_empty("url"), _URL_PATTERN, 2)
    rule_results = (
        pages.select(
            F.struct("*").alias("page"),
            _extract_host().alias("host"),
            path.alias("path"),
        )
        .withColumn("fit", _match_longest_rule(policy.rules))
        .select("page", "host", "path", "fit.*")
    )
    with temporary_tables() as keep:
        hosts = materialize(
            _summarize_hosts(rule_results, policy.blocked_words), "hosts"
        )
        seeds = hosts.filter(F.col("is_trust").isNotNull())
        scored = hosts.join(
            propagate_trust(extract_host_links(pages), seeds), "host", "left"
        ).fillna(0.0)
        # Round the scores so that verdicts do not depend on floating-point summation order.
        trust, distrust = (
            F.round(name, 9).alias(name) for name in ("trust", "distrust")
        )
        is_blocked = ~F.col("is_trust") | (
            (distrust >= policy.min_distrust) & (trust < distrust)
        )
        host_verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("standing")
        host_verdicts = scored.select("host", "pages", trust, distrust, host_verdict)
        host_verdicts = keep(materialize(host_verdicts, "standings"))
    skewed_hosts = HeavyKeys(host_verdicts, ["host"], "pages")
    classified = skewed_hosts.join(
        rule_results, host_verdicts, spread_by=["page.page_id", "path"], how="left"
    )
    return classified.withColumn("verdict", F.coalesce("verdict", "standing"))


def _summarize_hosts(
    rule_results: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Count `pages` per `host` and label seed hosts with `is_trust` (null for other hosts)."""

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    words = F.lit([word.lower() for word in blocked_words]).cast("array<string>")
    is_blocked = F.arrays_overlap(F.split("host", "[^a-z]+"), words) | has_majority(
        BLOCK
    )
    is_trusted = F.when(is_blocked, False).when(has_majority(ALLOW), True)
    return rule_results.groupBy("host").agg(
        F.count("*").alias("pages"), is_trusted.alias("is_trust")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"every rule needs a host and the verdict {ALLOW} or {BLOCK}")

    def build_match(name: str | None, verdict: str | None) -> Column:
        fields = {"rule": name, "verdict": verdict}
        return F.struct(
            *(F.lit(value).cast("string").alias(key) for key, value in fields.items())
        )

    case_expr = F.when(F.lit(False), build_match(None, None))
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        path_matches = F.col("path").startswith(rule.path)
        case_expr = case_expr.when(
            host_matches & path_matches,
            build_match(rule.host + rule.path, rule.verdict),
        )
    return case_expr


def _extract_host() -> Column:
    return _lower_ascii(F.regexp_extract(text_or_empty("url"), _URL_PATTERN, 1))


def _lower_ascii(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
