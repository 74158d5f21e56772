"""URL allowlist and blocklist matching, using only built-in SQL functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
that is least frequent among the corpus URLs. An equi-join on URL tokens yields candidate rules, and
regular expressions are evaluated only for those candidates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.columns import map_literal, or_default
from habitlens.llm.frames import nest_columns, checkpoint_to_storage, unnest_columns
from habitlens.operators.joins import create_single_row_df, salted_join

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 16 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
# Matches optional subdomains, the rule's host, the end of the URL's host, then the rule's path.
_RULE_REGEX_TEMPLATE = r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s"
# A rule token is complete unless a wildcard or the unanchored end of the path could extend it.
_COMPLETE_TOKEN_REGEX = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
_TOKEN_DELIMITER_REGEX = r"[^A-Za-z0-9]+"
# Added to every URL's tokens, as the join key for rules with no complete token.
_CATCH_ALL_TOKEN = ""
_INDEX_ROW_BYTES = 100


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create the rules DataFrame for ``classify_urls`` from a small rule-to-verdict mapping."""
    return create_single_row_df(spark).select(
        F.explode(map_literal(verdicts)).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, highest-priority matching ``rule`` if any, and ``verdict``.

    ``rules`` has the columns ``rule`` (a host and path such as ``example.net/en/``) and
    ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    ``*`` matches any characters within the host or the path. The longest rule takes precedence;
    ties go to ``block``, then to the alphabetically last rule. Rules containing a null are ignored.
    An index of up to ``max_broadcast_bytes`` is broadcast; a larger one uses a salted join to
    handle skewed tokens.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``. All
    rows are preserved, including duplicates. Existing columns with the output names are replaced.
    """
    host, path = _extract_host_and_path(url_col)
    url_tokens = _tokenize_urls(pages, url_col)
    index = index_rules(rules, pages, max_broadcast_bytes, url_col)
    if _estimate_index_bytes(index) <= max_broadcast_bytes:
        candidates = url_tokens.join(F.broadcast(index), "token")
    else:
        candidates = salted_join(url_tokens, index, "token", "target")

    matches = candidates.filter(F.regexp_instr("target", F.col("regex")) > 0)
    priority = F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    verdicts = matches.groupBy("target").agg(F.max(priority).alias("winner"))
    verdicts = checkpoint_to_storage(
        verdicts.select("target", "winner.rule", "winner.verdict"), "verdicts"
    )
    keyed_pages = nest_columns(pages, host=host, path=path).withColumn(
        "target", F.concat("host", "path")
    )
    return unnest_columns(
        keyed_pages.join(verdicts, "target", "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=or_default("verdict", default_verdict),
    )


def index_rules(
    rules: DataFrame,
    pages: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    url_col: str = "url",
) -> DataFrame:
    """Return each rule with its ``regex`` and its ``token`` found in the fewest distinct URLs."""
    rule_tokens = checkpoint_to_storage(_extract_candidate_tokens(rules), "rules")
    url_tokens = _tokenize_urls(pages, url_col)
    if _estimate_index_bytes(rule_tokens) <= max_broadcast_bytes:
        url_tokens = url_tokens.join(
            F.broadcast(rule_tokens.select("token")), "token", "left_semi"
        )
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(F.struct(or_default("count", 0), "token"))["token"].alias(
        "token"
    )
    return checkpoint_to_storage(
        token_counts.groupBy("rule", "verdict", "regex").agg(rarest_token), "rule-index"
    )


def _extract_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(or_default(url_col, ""), _HOST_PATH_REGEX, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _tokenize_urls(pages: DataFrame, url_col: str) -> DataFrame:
    """Explode each distinct ``target`` (host and path) into one row per ``token``."""
    targets = pages.select(
        F.concat(*_extract_host_and_path(url_col)).alias("target")
    ).distinct()
    tokens = F.array_union(
        F.split("target", _TOKEN_DELIMITER_REGEX), F.array(F.lit(_CATCH_ALL_TOKEN))
    )
    return targets.withColumn("token", F.explode(tokens))


def _estimate_index_bytes(index: DataFrame) -> int:
    row_bytes = (
        F.octet_length(F.concat("token", "rule", "verdict", "regex")) + _INDEX_ROW_BYTES
    )
    return index.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _extract_candidate_tokens(rules: DataFrame) -> DataFrame:
    """Return one row per rule and candidate index ``token``, with the rule's ``regex``."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))

    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", r"(?s)/.*", 0)
    regex = F.format_string(
        _RULE_REGEX_TEMPLATE, glob_to_regex(host, "[^/]*"), glob_to_regex(path, ".*")
    )
    # A rule without a path is anchored at the end of the URL's host, so its last token is complete.
    normalized_rule = F.concat(host, F.when(path == "", "/").otherwise(path))
    complete_tokens = F.array_distinct(
        F.regexp_extract_all(normalized_rule, F.lit(_COMPLETE_TOKEN_REGEX), 0)
    )
    valid_rules = rules.select("rule", "verdict").dropna().distinct()
    rule_tokens = valid_rules.select(
        "*", regex.alias("regex"), F.explode_outer(complete_tokens).alias("token")
    )
    return rule_tokens.fillna(_CATCH_ALL_TOKEN, ["token"])
