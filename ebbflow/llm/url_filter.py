"""Filter URLs with allow and block rules, using an inverted index to avoid a cross join.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain, choosing the token that occurs in the fewest URLs. An equi-join on tokens finds the
candidate rules for each URL, and only their regular expressions are evaluated. Rules are stored in
a DataFrame, so millions of rules use a shuffle join while a small rule set is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    concat,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import get_latest_per_key
from ebbflow.sources.folders import ScratchSpace

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"

# Skip tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"

# Added to every URL's tokens, and used as the index key for rules without a whole token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    parts = [(verdict, *pattern.partition("/")) for verdict, pattern in rules]
    rows = [
        {"verdict": verdict, "host": host, "path": slash + rest}
        for verdict, host, slash, rest in parts
    ]
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the URL's path. ``*`` matches any text within the host or within the path, and a null or
    empty part matches anything. The longest match wins, with ``block`` taking precedence over ``allow``
    on ties. If nothing matches, the rule is null and the verdict defaults to ``otherwise``.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Duplicate pages are preserved, duplicate rules are deduplicated, and rules with a null verdict are
    ignored. Either input may be empty.
    """
    parsed_pages = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    addresses = parsed_pages.select(concat("host", "path").alias("address")).distinct()
    tokens = array_union(
        regexp_extract_all("address", lit(_TOKEN_PATTERN), 0), lit([_WILDCARD_TOKEN])
    )
    address_tokens = addresses.withColumn("token", explode_outer(tokens))

    # Materialize the index so that Spark knows its size and broadcasts it only if it is small.
    rule_index = ScratchSpace(pages.sparkSession).keep(
        build_rule_index(rules, address_tokens)
    )
    matches = lookup_join(address_tokens, rule_index, ["token"], "inner").where(
        regexp_like("address", "regex")
    )
    scored_matches = matches.select(
        "address", length("rule").alias("length"), "verdict", "rule"
    )
    best_matches = get_latest_per_key(
        scored_matches, ["address"], ["length", "verdict"]
    )

    joined = lookup_join(
        parsed_pages.withColumn("address", concat("host", "path")),
        best_matches,
        ["address"],
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(otherwise)).alias("verdict"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``regex`` and least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    path = when((path == "") | path.startswith("/"), path).otherwise(
        concat(lit("/"), path)
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        when(host == "", "[^/]*").otherwise(_wildcard_to_regex(host, "[^/]*")),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    whole_tokens = regexp_extract_all(
        concat(host, lit(" "), path, lit("*")), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens = rules.where("verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        explode_outer(whole_tokens).alias("token"),
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    token_counts = lookup_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"]
    )
    return token_counts.groupBy("rule", "verdict", "regex").agg(
        coalesce(rarest_token, lit(_WILDCARD_TOKEN)).alias("token")
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
