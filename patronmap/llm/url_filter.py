"""URL allow and block rules, matched with an equi-join on hashed host-suffix and path-prefix keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.llm.rows import quoted_col, text_col
from patronmap.llm.staging import store
from patronmap.operators.relational import join_lookup

VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# A question mark is a safe delimiter because neither the host nor the path can contain one.
DIGEST_EXPR = "unhex(sha2(suffix || '?' || prefix, 256)) AS digest"

# When several rules match, the one with the greatest struct takes precedence.
PRECEDENCE_EXPR = "struct(length(suffix || prefix) AS size, length(suffix) AS host_size, verdict, suffix || prefix AS name)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    hash_bytes: int = 4,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the applied `rule` (or null) and the `verdict` for each input row.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when its path is
    a prefix of the URL's. Precedence goes to the longest rule, then the longest host, then block over allow. URLs
    with no match get the `default` verdict. A rule with a null path matches every path; one with no host is ignored.

    The host extends from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased. The path extends
    from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. Ids may be null or
    duplicated, and other columns are ignored.

    The join key is the first `hash_bytes` bytes of the SHA-256 digest, and the full digest verifies each match. The
    rules are broadcast if their measured size is small; otherwise hot keys, such as top-level domains, are salted.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    rules = _validate_rules(rules)
    short_hash = f"substring(digest, 1, {hash_bytes}) AS short_hash"
    hashed_rules = rules.selectExpr(
        DIGEST_EXPR, f"{PRECEDENCE_EXPR} AS rule"
    ).selectExpr("*", short_hash)
    lookup = store(
        aggregate(
            hashed_rules.groupBy("short_hash"),
            candidates="collect_list(struct(digest, rule))",
        ),
        "rules",
    )

    url = text_col(url_column)
    parsed_urls = pages.select(
        quoted_col(id_column).alias("page_id"),
        _ascii_lower(F.regexp_extract(url, HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_PATH_PATTERN, 2).alias("path"),
    )
    joined = join_lookup(
        _expand_lookup_keys(parsed_urls, rules).selectExpr("*", short_hash),
        lookup,
        ["short_hash"],
        "left",
    )
    best_matches = aggregate(
        joined.filter("is_first OR candidates IS NOT NULL").groupBy(
            "page_id", "host", "path"
        ),
        rule="max(array_max(filter(candidates, candidate -> candidate.digest = digest).rule))",
        rows="count_if(is_first)",
    )
    verdict = F.coalesce("rule.verdict", F.lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "copy", F.expr("explode(sequence(1L, rows))")
    )
    return with_duplicates.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), verdict
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules with a host and verdict, returning host `suffix`, path `prefix` and `verdict`."""
    verdict_error = F.raise_error(F.lit(f"A rule's verdict must be one of {VERDICTS}"))
    verdict = (
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict")
    )
    complete_rules = rules.filter(
        F.col("verdict").isNotNull() & (text_col("host") != "")
    )
    return complete_rules.select(
        _ascii_lower(text_col("host")).alias("suffix"),
        text_col("path").alias("prefix"),
        verdict,
    ).distinct()


def _expand_lookup_keys(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into a `digest` per host depth and path length used by `rules`. `is_first` flags one row per URL."""
    # Safe to collect: n distinct lengths require about n * n / 2 characters of rules, so both lists stay small.
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set(_count_host_labels("suffix")),
            F.collect_set(F.length("prefix")),
        ).first()
    )
    candidate_depths = F.filter(
        depths, lambda depth: depth <= _count_host_labels("host")
    )
    candidate_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
    with_depths = parsed_urls.select(
        "*", F.posexplode_outer(candidate_depths).alias("depth_no", "depth")
    )
    with_lengths = with_depths.select(
        "*", F.posexplode_outer(candidate_lengths).alias("length_no", "length")
    )
    key_parts = with_lengths.selectExpr(
        "*",
        "substring_index(host, '.', -depth) AS suffix",
        "left(path, length) AS prefix",
    )
    return key_parts.selectExpr(
        *parsed_urls.columns,
        "nvl(depth_no, 0) + nvl(length_no, 0) = 0 AS is_first",
        DIGEST_EXPR,
    )


def _count_host_labels(host_column: str) -> Column:
    return F.size(F.split(host_column, r"\."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
