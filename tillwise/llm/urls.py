"""Allow or block pages using host and path rules.

Each URL is expanded into a small set of lookup expressions: every host suffix combined with every
directory prefix of its path. These are equi-joined to the rules on a prefix of their SHA-256
digests, so the cost does not depend on the number of rules. Candidate matches are then verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.llm.columns import ascii_lower, count_matches, coalesce_empty
from tillwise.llm.lookups import skew_join
from tillwise.runtime.scratch import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and a ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the page's path. The longest rule takes precedence; ties
    go to the longer host, then to a block. Unmatched pages get a null rule and the ``default``
    verdict.

    Hosts are compared as written, including any port or userinfo. A null URL, or one without
    ``://``, has an empty host and path and matches no rule. Rules without a host are ignored, a
    null rule path is treated as empty, and an unknown verdict raises an error. Every input row
    produces one output row, including duplicates. URLs are expanded only to the maximum rule depth.
    """
    rule_index = materialize(_build_rule_index(rules))
    max_labels, max_depth, max_path_length, has_invalid_verdict = rule_index.agg(
        F.max(count_matches("rule_host", r"\.") + 1),
        F.max(count_matches("rule_path", "/")),
        F.max(F.length("rule_path")),
        F.some(~coalesce_empty("verdict").isin(*VERDICTS)),
    ).first()
    if has_invalid_verdict or default not in VERDICTS:
        raise ConfigurationError(f"a verdict must be one of {VERDICTS}")
    if not 1 <= prefix_bytes <= 7:
        raise ConfigurationError("a hash prefix has 1 to 7 bytes")

    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    # Rules depend only on this part of the URL, so evaluate them once per distinct scope.
    scope = F.struct(
        F.substring_index("host", ".", -(max_labels or 1)).alias("host"),
        F.substring("path", 1, max_path_length or 0).alias("path"),
    )
    scope_counts = materialize(parsed.groupBy(scope.alias("scope")).count())
    scope_verdicts = materialize(
        _select_best_matching_rules(
            _build_lookup_expressions(scope_counts, max_depth or 0),
            rule_index,
            prefix_bytes,
        )
    )
    joined = skew_join(
        parsed, scope, scope_verdicts, F.struct("page_id", "url"), scope_counts
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Index each rule by the digest of its host and the directory part of its path."""
    host = ascii_lower("host")
    path = coalesce_empty("path")
    directory = F.regexp_extract(path, r"(?s)^(.*/)?", 0)
    return (
        rules.filter(F.col("host").rlike(r"^[^/]+\z"))
        .select(
            F.sha2(F.concat(host, directory), 256).alias("rule_digest"),
            host.alias("rule_host"),
            path.alias("rule_path"),
            "verdict",
        )
        .distinct()
    )


def _build_lookup_expressions(scopes: DataFrame, max_depth: int) -> DataFrame:
    host = F.col("scope.host")
    path = F.col("scope.path")

    def substring_index(text: Column, delimiter: str, count: Column) -> Column:
        return F.call_function(
            "substring_index", text, F.lit(delimiter), count.cast("int")
        )

    suffixes = F.transform(
        F.sequence(F.lit(1), count_matches(host, r"\.") + 1),
        lambda count: substring_index(host, ".", -count),
    )
    directories = F.transform(
        F.sequence(F.lit(0), F.least(count_matches(path, "/"), F.lit(max_depth))),
        lambda count: F.when(
            count > 0, F.concat(substring_index(path, "/", count), F.lit("/"))
        ).otherwise(""),
    )
    return (
        scopes.withColumn("suffix", F.explode(suffixes))
        .withColumn("directory", F.explode(directories))
        .select("scope", F.sha2(F.concat("suffix", "directory"), 256).alias("digest"))
    )


def _select_best_matching_rules(
    expressions: DataFrame, rule_index: DataFrame, prefix_bytes: int
) -> DataFrame:
    def extract_prefix(digest_col: str) -> Column:
        return F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("long")

    rules_by_prefix = rule_index.select(
        extract_prefix("rule_digest").alias("prefix"), "*"
    )
    candidates = skew_join(
        expressions,
        extract_prefix("digest"),
        rules_by_prefix,
        F.col("scope"),
        how="inner",
    )
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.length("rule_host"), "verdict", rule.alias("rule")
    )
    return (
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .filter(F.startswith("scope.path", "rule_path"))
        .groupBy("scope")
        .agg(F.max(precedence).alias("winner"))
        .select("scope", "winner.rule", "winner.verdict")
    )
