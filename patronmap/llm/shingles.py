"""MinHash signatures, bitmaps and exact similarities over the character shingles of lines, in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronmap.functions.rows import aggregate
from patronmap.workspace import parallelism

# Number of 64-bit words in a line's bitmap. Each distinct shingle flips one bit.
BITMAP_WORDS = 16

# Updating an aggregate costs far more than hashing a shingle, so each exploded row carries several shingles.
SIGNATURE_SHINGLES_PER_ROW = 8
COLLECTED_SHINGLES_PER_ROW = 24

# One 64-bit hash ranks a shingle in three independent permutations, each with its own 21 leading bits.
PERMUTATIONS_PER_HASH = 3
BITS_PER_PERMUTATION = 21

# Lines are sliced in UTF-32, which allows constant-time character indexing.
CHARACTER_BYTES = 4


@dataclass(frozen=True)
class LineMatchSettings:
    """Similarity threshold and MinHash LSH parameters for finding near-duplicate lines.

    Lines match if the Jaccard similarity of their sets of `shingle_chars`-character shingles is at least
    `threshold`; a shorter line is a single shingle. Lines with similarity s share a bucket with a probability
    of about 1 - (1 - s ** band_size) ** bands, which by default is 0.997 at the threshold and 0.99997 at 0.9.

    With `sql_only`, no Python runs on the executors, at the cost of more CPU time. The SQL and Arrow implementations
    hash shingles differently, so their rare false negatives differ.
    """

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    band_size: int = 3
    sql_only: bool = True

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands must not be empty"
            )


def signatures(lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Return `copies` and LSH `buckets` (one per band) for each distinct `text`, keyed by hashes `high` and `low`.

    Shingles are exploded and immediately aggregated, so they stay within whole-stage codegen.
    """
    slots = range(SIGNATURE_SHINGLES_PER_ROW)
    band_rows = range(settings.band_size)
    ranks = (
        f"{_permutation_rank(f'hash_{slot}', row)} AS rank_{row}_{slot}"
        for row in band_rows
        for slot in slots
    )
    ranked = _hash_shingles(
        lines, ["high", "low"], settings, SIGNATURE_SHINGLES_PER_ROW
    ).selectExpr("high", "low", "start", *ranks)

    def build_bucket_expr(band: int) -> str:
        # Rows within a band have independent ranks. Each band's XOR mask starts the ordering elsewhere in the rank range.
        mask = band * 2**32 // settings.bands - 2**31 + 1
        minhashes = (
            f"min(least({', '.join(f'rank_{row}_{slot} ^ {mask}' for slot in slots)}))"
            for row in band_rows
        )
        return f"xxhash64({band}, {', '.join(minhashes)})"

    buckets = f"array({', '.join(map(build_bucket_expr, range(settings.bands)))})"
    return aggregate(
        ranked.groupBy("high", "low"), copies="count_if(start = 1)", buckets=buckets
    )


def bitmaps(texts: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """For each `line`, count the distinct `shingles` of its `text` and build a `bitmap` in which each flips one bit."""
    hashes = _collect_hash_sets(
        repartition_by_keys(texts, "line"), ["line"], settings
    ).selectExpr("line", "explode_outer(hashes) AS hash")
    bits = hashes.selectExpr(
        "line",
        f"pmod(hash >> 6, {BITMAP_WORDS}) AS word",
        "1L << int(hash & 63) AS bit",
    )
    word_exprs = ", ".join(
        f"bit_xor(if(word = {word}, bit, 0L))" for word in range(BITMAP_WORDS)
    )
    return aggregate(
        bits.groupBy("line"), shingles="count(*)", bitmap=f"array({word_exprs})"
    )


def join_side_columns(side: str) -> list[str]:
    """Build a select list that flattens `line`, `shingles` and `bitmap`, so a join compares them without unpacking."""
    word_exprs = (
        f"bitmap[{word}] AS {side}_word_{word}" for word in range(BITMAP_WORDS)
    )
    return [f"line AS {side}", f"shingles AS {side}_shingles", *word_exprs]


def could_match(left: str, right: str, settings: LineMatchSettings) -> str:
    """Build a prefilter predicate with no false negatives for two lines projected by `join_side_columns`.

    Each bit in which the bitmaps differ implies at least one shingle that the lines do not share.
    """
    hamming_distance = " + ".join(
        f"bit_count({left}_word_{word} ^ {right}_word_{word})"
        for word in range(BITMAP_WORDS)
    )
    min_difference = (
        f"greatest({hamming_distance}, abs({left}_shingles - {right}_shingles))"
    )
    max_difference_ratio = (1 - settings.threshold) / (1 + settings.threshold) + 1e-9
    return f"{min_difference} <= {max_difference_ratio!r}D * ({left}_shingles + {right}_shingles)"


def similarities(pair_lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Compute the Jaccard `similarity` over all shingles of lines `a` and `b`, given one `text` row per `line`.

    Shingles are compared by their 64-bit hashes. For 1,000-character lines, a hash collision makes the shingle
    count off by one for one pair in 10 ** 13.
    """
    grouped_sets = _collect_hash_sets(
        repartition_by_keys(pair_lines, "a", "b"), ["a", "b", "line"], settings
    ).groupBy("a", "b")
    size_exprs = "summed, size(array_distinct(hashes)) AS united"
    pair_hashes = aggregate(
        grouped_sets, summed="sum(size(hashes))", hashes="flatten(collect_list(hashes))"
    )
    # A generator keeps Spark from duplicating the expensive expression in a downstream filter.
    pair_sizes = pair_hashes.selectExpr(
        "a", "b", f"inline(array(struct({size_exprs})))"
    )
    return pair_sizes.selectExpr("a", "b", "(summed - united) / united AS similarity")


def repartition_by_keys(lines: DataFrame, *keys: str) -> DataFrame:
    """Repartition lines by `keys` across all cores, so that their shingles can be aggregated without a shuffle."""
    return lines.repartition(parallelism(lines.sparkSession), *keys)


def _hash_shingles(
    lines: DataFrame,
    keys: list[str],
    settings: LineMatchSettings,
    shingles_per_row: int,
) -> DataFrame:
    """Explode lines into `keys`, `start` and `shingles_per_row` hashes, padding the last row with the last shingle."""
    shingle_bytes = CHARACTER_BYTES * settings.shingle_chars
    starts = (f"start + {CHARACTER_BYTES * slot}" for slot in range(shingles_per_row))
    shingles = (
        f"substring(characters, if({start} < last, {start}, last), {shingle_bytes})"
        for start in starts
    )
    return (
        lines.selectExpr(*keys, "encode(text, 'UTF-32') AS characters")
        .selectExpr(
            "*", f"greatest(length(characters) - {shingle_bytes - 1}, 1) AS last"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, last, {CHARACTER_BYTES * shingles_per_row})) AS start",
        )
        .selectExpr(
            *keys,
            "start",
            *(
                f"xxhash64({shingle}) AS hash_{slot}"
                for slot, shingle in enumerate(shingles)
            ),
        )
    )


def _permutation_rank(shingle_hash: str, band_row: int) -> str:
    """Build the SQL expression for a shingle's rank in the MinHash permutation of `band_row`."""
    seed, permutation = divmod(band_row, PERMUTATIONS_PER_HASH)
    hash_expr = f"xxhash64({seed}, {shingle_hash})" if seed else shingle_hash
    return f"int(shiftright(shiftleft({hash_expr}, {BITS_PER_PERMUTATION * permutation}), 32))"


def _collect_hash_sets(
    lines: DataFrame, keys: list[str], settings: LineMatchSettings
) -> DataFrame:
    """Collect the distinct shingle `hashes` of each line, identified by `keys`."""
    hashes = f"array({', '.join(f'hash_{slot}' for slot in range(COLLECTED_SHINGLES_PER_ROW))}) AS hashes"
    rows = _hash_shingles(lines, keys, settings, COLLECTED_SHINGLES_PER_ROW).selectExpr(
        *keys, hashes
    )
    return aggregate(
        rows.groupBy(keys), hashes="array_distinct(flatten(collect_list(hashes)))"
    )
