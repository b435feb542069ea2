"""URL classification against an allow/block list of any size.

Every URL is expanded into the rule keys that could match it: its host and each parent domain, combined with its path
and each parent directory. A blocked Bloom filter of the rules discards nearly all of these map-side, and an exact hash
join with the rules removes the remaining false positives. Only the filter, whose size is bounded, is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bloom import BlockedBloomFilter
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` without query or fragment. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW, bits_per_key: float = 16
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    A rule in ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains. A path ending in a slash
    is a prefix match; any other path must match exactly. The longest rule takes precedence, then the longer host, then
    ``block``. ``rule`` is the matched host and path; if nothing matches, it is null and the verdict is ``unlisted``.

    Null, empty and malformed URLs have an empty host and path and match no rule. Rules with a null field or an empty
    host are ignored. The verdict depends only on the URL, so ids may be null or duplicated. URL expansion is capped at
    the maximum depth of the rules. Other columns are ignored, and either input may be empty.
    """
    normalized_rules = checkpoint(_normalize_rules(rules))
    max_labels, max_slashes = normalized_rules.agg(
        F.max(_count_char("rule_host", ".")) + 1, F.max(_count_char("rule_path", "/"))
    ).first()
    bloom_filter = BlockedBloomFilter.of(
        normalized_rules.select("rule_host", "rule_path"), bits_per_key
    )

    urls = pages.select("page_id", *parse_host_and_path(F.col("url")))
    candidates = (
        urls.select("host", "path")
        .withColumn("rule_host", F.explode(_domain_suffixes(max_labels or 1)))
        .withColumn("rule_path", F.explode(_path_prefixes(max_slashes or 0)))
    )
    # Duplicate URLs are combined before the shuffle, and the join is salted if a hot domain causes skew.
    bloom_hits = checkpoint(
        bloom_filter.possible_hits(
            candidates, F.col("rule_host"), F.col("rule_path")
        ).distinct()
    )
    rule_lookup = Lookup.of(
        _join_candidate_rules(normalized_rules, bloom_hits), ["rule_host", "rule_path"]
    )
    matches = rule_lookup.attach(bloom_hits).dropna(subset="verdict")

    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_matches = Lookup.of(
        matches.groupBy("host", "path").agg(F.max(precedence).alias("winner")),
        ["host", "path"],
    )
    verdict = F.coalesce("winner.verdict", F.lit(unlisted)).alias("verdict")
    return best_matches.attach(urls).select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
    )
    valid_rules = valid_rules.dropna().filter(F.col("rule_host") != "")
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(
        F.min("verdict")
    )
    return valid_rules.groupBy("rule_host", "rule_path").agg(verdict.alias("verdict"))


def _join_candidate_rules(rules: DataFrame, bloom_hits: DataFrame) -> DataFrame:
    """Semi-join the rules with the distinct keys that passed the Bloom filter, so each key is looked up once."""
    candidate_keys = bloom_hits.select("rule_host", "rule_path").distinct()
    return rules.join(
        candidate_keys.hint("shuffle_hash"), ["rule_host", "rule_path"], "semi"
    )


def _domain_suffixes(max_labels: int) -> Column:
    label_counts = F.sequence(
        F.lit(1), F.least(_count_char("host", ".") + 1, F.lit(max_labels))
    )
    return F.transform(
        label_counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )


def _path_prefixes(max_slashes: int) -> Column:
    def get_prefix(num_slashes: Column) -> Column:
        directory = F.concat(
            F.call_function("substring_index", F.col("path"), F.lit("/"), num_slashes),
            F.lit("/"),
        )
        return F.when(num_slashes == 0, F.col("path")).otherwise(directory)

    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.least(_count_char("path", "/"), F.lit(max_slashes))),
            get_prefix,
        )
    )


def _count_char(column: str, character: str) -> Column:
    return F.length(column) - F.length(F.replace(column, F.lit(character)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
