"""Allow and block rules for URLs, indexed by their rarest literal token.

A list may hold millions of rules, too many to test against every URL. Instead, each rule is indexed
by whichever of its tokens occurs in the fewest URLs. URLs are joined to this index by token, and
only the candidate rules' regular expressions are evaluated. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL's tokens as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. ``*`` matches any text within the host or
    the path. The longest matching rule takes precedence; ties go to block rules, then to the rule
    that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows, null ids and
    URLs of any length are processed normally. Extra columns are ignored, and empty input returns no
    rows. Rules with no host, or with a verdict other than allow or block, are ignored; a rule with
    no path matches every path.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_pages = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    addresses = parsed_pages.select("host", "path").distinct()
    address = F.concat("host", "path")
    tokens = F.array_append(
        F.regexp_extract_all(address, F.lit("[A-Za-z0-9]+"), 0), _WILDCARD_TOKEN
    )
    postings = addresses.withColumn("token", F.explode(F.array_distinct(tokens)))

    candidates = lookup(postings, index_rules(rules, postings), "token")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.regexp_like(address, "pattern"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    pages_with_rules = lookup(parsed_pages, best_matches, ["host", "path"], "left")
    return pages_with_rules.select("page_id", "host", "path", "winner.rule", verdict)


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``pattern`` and rarest ``token`` as the index key.

    ``postings`` has one ``token`` row for each URL that contains the token.
    """
    rule_tokens = _compile_rules(rules).withColumn("token", F.explode_outer("tokens"))
    rule_tokens = rule_tokens.fillna({"token": _WILDCARD_TOKEN})
    with_counts = lookup(
        rule_tokens, postings.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    by_rule = with_counts.groupBy("rule", "verdict", "pattern")
    return by_rule.agg(F.min_by("token", sort_key).alias("token"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = F.translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    pattern = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    # Skip tokens next to a wildcard or at the end of the path prefix, since they may match only
    # part of a URL's token.
    full_glob = F.concat(
        host, F.when(path == "", "").otherwise(F.concat(path, F.lit("*")))
    )
    whole_token_pattern = F.lit("(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])")
    return rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.regexp_extract_all(full_glob, whole_token_pattern, 0).alias("tokens"),
    )


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))
