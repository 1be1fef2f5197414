"""Corpus-wide removal of exact and near-duplicate lines using MinHash LSH.

1. Compute a MinHash signature from each line's character shingles and split it into bands. Lines with a matching
   band share a bucket. Only hashes are shuffled.
2. A bucket of two lines yields one candidate pair. Larger buckets are split into small random blocks, where each line
   is paired with one likely match. Pairs are verified by exact Jaccard similarity and merged with union-find. This
   connects a large cluster of near-duplicates in linear time.
3. Compare lines outside a bucket's largest connected component with the rest of the bucket, in salted
   blocks, so that no match within a bucket is missed. In steps 2 and 3, a bitmap filter prunes nearly all
   non-matching pairs with no false negatives.
4. Keep the first line of each component.

All steps use DataFrame operations and SQL functions. With `LineMatchSettings(sql_only=False)`, shingle-level
computation runs on Arrow batches instead.
"""

from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.llm import shingle_arrays, shingles
from patronmap.llm.rows import (
    id_col,
    document_key_from_columns,
    quoted_col,
    valid_utf8_col,
)
from patronmap.llm.shingles import LineMatchSettings, join_side_columns, could_match
from patronmap.llm.staging import store
from patronmap.llm.union_find import union_edges, with_root
from patronmap.operators.relational import (
    broadcast_if_small,
    is_broadcastable,
    join_lookup,
)

LINES_PER_FIRST_BLOCK = 16
LINES_PER_BLOCK = 256
JOIN_SIDES = ("host", "guest")

# Identical lines are identified by a 128-bit hash.
LINE_HASHES = ("xxhash64(text) AS high", "xxhash64(1, text) AS low")


def find_duplicate_lines(
    documents: DataFrame,
    settings: LineMatchSettings = LineMatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, zero-based `line_no`, `kept_doc_id`, `kept_line_no` and the `document` key per line to remove.

    Texts are split on line feeds. In each connected component of matching lines, the first by id and position is kept;
    null ids sort last. Blank lines are always kept. Rows with the same id and text count as one document.
    """
    keyed = documents.select(
        document_key_from_columns(id_column, text_column).alias("document"),
        valid_utf8_col(text_column).alias("body"),
    )
    exploded = keyed.select(
        "document", F.posexplode(F.split("body", "\n")).alias("line_no", "text")
    )
    lines = exploded.filter(F.col("text").rlike(r"\S")).selectExpr("*", *LINE_HASHES)

    # Give each distinct line a surrogate key, which is stable once materialized. Results do not depend on its value.
    signatures = _get_shingle_backend(settings).signatures(lines, settings)
    keyed_signatures = store(
        signatures.withColumn("line", F.monotonically_increasing_id()), "signatures"
    )
    members = _get_bucket_members(keyed_signatures)
    occurrences = _find_candidate_occurrences(lines, keyed_signatures, members)
    forest = _find_components(members, occurrences, settings)

    locations = with_root(occurrences.select("line", "place"), forest, "line")
    first_locations = aggregate(
        locations.groupBy("root"), first="min(place)", copies="count(*)"
    ).filter("copies > 1")
    duplicates = join_lookup(
        locations, store(first_locations.drop("copies"), "first-lines"), ["root"]
    ).filter("place != first")
    return duplicates.selectExpr(
        "place.document.doc_id",
        "place.line_no",
        "first.document.doc_id AS kept_doc_id",
        "first.line_no AS kept_line_no",
        "place.document",
    )


def remove_duplicate_lines(
    documents: DataFrame,
    settings: LineMatchSettings = LineMatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, `removed_lines` and the deduplicated `text` for each input row.

    See `find_duplicate_lines` for which lines are removed. Null and empty texts have no lines and are returned
    unchanged. Identical rows get the same result. Other columns are ignored.
    """
    duplicates = find_duplicate_lines(documents, settings, id_column, text_column)
    removals = store(
        aggregate(
            duplicates.groupBy("document"), removed="sort_array(collect_set(line_no))"
        ),
        "removals",
    )
    keyed = documents.select(
        document_key_from_columns(id_column, text_column).alias("document"),
        id_col(id_column).alias("doc_id"),
        quoted_col(text_column).cast("string").alias("text"),
    )
    joined = keyed.join(broadcast_if_small(removals), "document", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return joined.selectExpr(
        "doc_id",
        "bigint(if(text != '', size(lines), 0)) AS n_lines",
        "bigint(nvl(array_size(removed), 0)) AS n_removed",
        "nvl(removed, array()) AS removed_lines",
        f"if(removed IS NULL, text, array_join({remaining_lines_expr}, chr(10))) AS text",
    )


def _get_shingle_backend(settings: LineMatchSettings) -> ModuleType:
    return shingles if settings.sql_only else shingle_arrays


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Materialize the `bucket`, bucket `size`, `line` and line hashes for each member of a multi-line bucket."""
    bucketed_lines = signatures.selectExpr(
        "line", "high", "low", "explode(buckets) AS bucket"
    )
    shared_buckets = store(
        aggregate(bucketed_lines.groupBy("bucket"), size="count(*)").filter("size > 1"),
        "buckets",
    )
    return store(join_lookup(bucketed_lines, shared_buckets, ["bucket"]), "members")


def _find_candidate_occurrences(
    lines: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Materialize the location (`place`) of every occurrence of a `line` that has exact duplicates or shares a bucket.

    `size` is the size of the line's largest bucket. `text` is null unless the line shares a bucket.
    """
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "line", "high", "low", "1L AS size"
    )
    candidates = aggregate(
        members.drop("bucket")
        .unionByName(exact_duplicates)
        .groupBy("line", "high", "low"),
        size="max(size)",
    )
    locations = lines.selectExpr(
        "high", "low", "struct(document, line_no) AS place", "text"
    )
    occurrences = join_lookup(locations, store(candidates, "suspects"), ["high", "low"])
    return store(
        occurrences.selectExpr(
            "line", "place", "size", "if(size > 1, text, NULL) AS text"
        ),
        "occurrences",
    )


def _find_components(
    members: DataFrame, occurrences: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Build the union-find forest of matching lines that share a bucket."""
    texts = store(
        occurrences.filter("size > 1").select("line", "size", "text").distinct(),
        "line-texts",
    )
    bitmaps = store(
        _get_shingle_backend(settings).bitmaps(texts.filter("size > 2"), settings),
        "bitmaps",
    )
    large_bucket_members = store(
        join_lookup(members.filter("size > 2").drop("high", "low"), bitmaps, ["line"]),
        "crowds",
    )
    direct_pairs = aggregate(
        members.filter("size = 2").groupBy("bucket"), a="min(line)", b="max(line)"
    ).select("a", "b")
    forest = union_edges(
        _verify_pairs(
            direct_pairs.union(
                _initial_candidate_pairs(large_bucket_members, settings)
            ),
            texts,
            settings,
        )
    )
    return union_edges(
        _verify_pairs(
            _remaining_candidate_pairs(large_bucket_members, forest, settings),
            texts,
            settings,
        ),
        forest,
    )


def _initial_candidate_pairs(
    members: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Pair each line in each bucket with the lowest-numbered candidate match in its block."""
    block_expr = (
        f"pmod(xxhash64(bucket, line), ceil(size / {LINES_PER_FIRST_BLOCK})) AS block"
    )
    left, right = (
        members.selectExpr("bucket", block_expr, *join_side_columns(side))
        for side in JOIN_SIDES
    )
    pairs = left.join(right, ["bucket", "block"]).filter(
        f"host < guest AND {could_match(*JOIN_SIDES, settings)}"
    )
    return aggregate(
        pairs.groupBy("bucket", F.col("guest").alias("b")), a="min(host)"
    ).select("a", "b")


def _remaining_candidate_pairs(
    members: DataFrame, forest: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Return candidate pairs that share a bucket but are not yet in the same component."""
    members_with_root = with_root(members, forest, "line")
    component_sizes = aggregate(
        members_with_root.groupBy("bucket", "root"), lines="count(*)"
    )
    bucket_stats = aggregate(
        component_sizes.groupBy("bucket"),
        core="max(struct(lines, root)).root",
        roots="count(*)",
        blocks=f"ceil(sum(lines) / {LINES_PER_BLOCK})",
    )
    unresolved = join_lookup(
        members_with_root,
        store(bucket_stats.filter("roots > 1"), "unsettled"),
        ["bucket"],
    )
    left = unresolved.selectExpr(
        "bucket",
        "pmod(xxhash64(line), blocks) AS block",
        "root",
        "core",
        *join_side_columns("host"),
    )
    right = unresolved.filter("root != core").selectExpr(
        "bucket",
        "explode(sequence(0L, blocks - 1)) AS block",
        "root AS guest_root",
        *join_side_columns("guest"),
    )
    pairs = left.join(right, ["bucket", "block"]).filter(
        f"root != guest_root AND (root = core OR host < guest) AND {could_match(*JOIN_SIDES, settings)}"
    )
    return pairs.selectExpr("least(host, guest) AS a", "greatest(host, guest) AS b")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Materialize the pairs whose exact Jaccard similarity over all shingles meets the threshold."""
    endpoints = store(pairs.distinct(), "pairs").selectExpr(
        "a", "b", "explode(array(a, b)) AS line"
    )
    # Pairs are much smaller than texts. Broadcast them when possible to avoid shuffling texts that no pair references.
    pair_texts = (
        texts.join(F.broadcast(endpoints), "line")
        if is_broadcastable(endpoints)
        else join_lookup(endpoints, texts, ["line"])
    )
    matches = (
        _get_shingle_backend(settings)
        .similarities(pair_texts, settings)
        .filter(F.col("similarity") >= settings.threshold)
    )
    return store(matches.select("a", "b"), "matches")
