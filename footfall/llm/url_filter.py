"""URL filtering with pattern-based allow and block rules.

A rule has the form ``host/path``. It matches its host and all subdomains if its path is a prefix of
the URL's path. ``*`` matches any characters within the host or the path, and a trailing ``$``
anchors the end of the path: ``example.com``, ``net/fr/``, ``casino*.com/``, ``*/*.exe$``.

Blocklists can contain millions of rules, so an inverted index avoids testing every URL against all
of them. Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are
joined to the index on their tokens, and only the candidate rules' regexes are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.runtime.shared import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN_SEPARATOR = r"[^A-Za-z0-9]+"
# Skip tokens next to a wildcard, since they may be only part of the URL's token.
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL as the fallback join key for rules with no literal token.
_UNIVERSAL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return each page's id with its ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``; rows with a null are ignored. The longest
    matching rule takes precedence. Ties go to block over allow, then to the last rule in code point
    order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are deduplicated by id,
    host and path, and a null id is treated like any other id. Other columns are ignored, and empty
    input returns no rows.
    """
    url = F.col(url_column)
    host_and_path = F.concat("host", "path")
    tokens = F.array_union(
        F.split(host_and_path, _TOKEN_SEPARATOR), F.array(F.lit(_UNIVERSAL_TOKEN))
    )
    url_tokens_df = pages.select(
        F.col(id_column).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    ).withColumn("token", F.explode(tokens))
    rule_index_df = materialize(
        index_rules(
            rules, url_tokens_df.groupBy("token").agg(F.count("*").alias("urls"))
        )
    )

    candidates_df = skew_join(
        url_tokens_df, rule_index_df, ["token"], load="urls", spread_by="id", how="left"
    )
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    return (
        candidates_df.withColumn(
            "fit", F.when(F.regexp_like(host_and_path, F.col("regex")), precedence)
        )
        .where(F.col("rule").isNotNull() | (F.col("token") == _UNIVERSAL_TOKEN))
        .groupBy("id", "host", "path")
        .agg(F.max("fit").alias("best"))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, rarest ``token`` and that token's count of ``urls``."""
    rule = F.col("rule")
    pattern = F.regexp_replace(rule, r"\$\z", "")
    host = _ascii_lower(F.substring_index(pattern, "/", 1))
    path = F.substr(pattern, F.length(host) + 1)
    is_end_anchored = rule.endswith("$")
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, wildcard=".*"),
        F.when(is_end_anchored, r"\z").otherwise(""),
    )
    expanded_pattern = F.concat(
        host, path, F.when(is_end_anchored | (path == ""), "").otherwise("*")
    )
    literal_tokens = F.regexp_extract_all(expanded_pattern, F.lit(_LITERAL_TOKEN), 0)
    token_sort_key = F.struct(
        F.zeroifnull("urls").alias("urls"), -F.length("token"), "token"
    )
    return (
        rules.select("rule", "verdict")
        .dropna()
        .withColumn(
            "token", F.explode(F.array_append(literal_tokens, _UNIVERSAL_TOKEN))
        )
        .join(token_counts, "token", "left")
        .groupBy("rule", "verdict")
        .agg(F.min(token_sort_key).alias("rarest"))
        .select("rarest.token", "rarest.urls", "rule", "verdict", regex.alias("regex"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))
