"""URL allowlist and blocklist filtering, matched by hash so that lists of any size need a single equi-join.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. The join key between expressions
and rules is a SHA-256 prefix, and matches are verified against the full digest. Everything runs in the JVM. The rules
are materialized first, so Spark broadcasts them only if their actual size allows. Otherwise it splits the skewed
partitions caused by expressions common to most URLs, such as ``com/``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode_outer,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from tillroll.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page.

    ``rules`` has a ``rule`` such as ``example.com/en/`` and its ``verdict``. A rule matches its host and all subdomains
    if the URL's path starts with the rule's path. The longest matching rule takes precedence; ties go to block rules,
    then to the last rule in code point order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Rows are deduplicated by id, host and
    path. Rules with a null field or no host are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    rules = materialize(_parse_rules(rules), "url-rules")
    # Generate expressions only for host depths and path lengths used by a rule. The longest rule bounds both sets.
    host_depths, path_lengths = rules.agg(
        collect_set("depth"), collect_set("length")
    ).first()
    digest = _digest(col("rule"))
    # The struct's field order defines rule precedence.
    rule_entry = struct(
        F.length("rule"),
        col("verdict") == BLOCK,
        "rule",
        "verdict",
        digest.alias("digest"),
    )
    rules_by_prefix = rules.groupBy(
        _digest_prefix(digest, prefix_bytes).alias("prefix")
    ).agg(collect_list(rule_entry).alias("listed"))

    url = coalesce(col(url_column), lit(""))
    lookups = (
        pages.select(
            col(id_column).alias("id"),
            _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn(
            "expression",
            explode_outer(
                _build_lookup_expressions(sorted(host_depths), sorted(path_lengths))
            ),
        )
        .withColumn("digest", _digest(col("expression")))
        .withColumn("prefix", _digest_prefix(col("digest"), prefix_bytes))
    )
    matching_rules = F.filter(
        "listed", lambda candidate: candidate["digest"] == col("digest")
    )
    return (
        lookups.join(materialize(rules_by_prefix, "url-prefixes"), "prefix", "left")
        .groupBy("id", "host", "path")
        .agg(F.max(array_max(matching_rules)).alias("winner"))
        .select(
            col("id").alias(id_column),
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules, adding the host ``depth`` (number of labels) and the path ``length``."""
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = substr(col("rule"), F.length(host) + 1)
    return (
        rules.filter((host != "") & col("verdict").isNotNull())
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            size(split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
        )
        .distinct()
    )


def _build_lookup_expressions(
    host_depths: list[int], path_lengths: list[int]
) -> Column:
    def build_for_depth(depth: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -depth)
        valid_lengths = F.filter(
            lit(path_lengths or [0]), lambda length: length <= F.length("path")
        )
        return transform(
            valid_lengths, lambda length: concat(host_suffix, left("path", length))
        )

    return array_distinct(flatten(transform(lit(host_depths or [1]), build_for_depth)))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, prefix_bytes)), 16, 10).cast("long")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
