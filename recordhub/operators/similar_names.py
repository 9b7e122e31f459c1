"""Find all pairs of names with the same birth date and an edit distance of at most two.

Blocking on birth date alone is not enough, as a placeholder date may account for a third of all
names. Two filters generate candidate pairs, and neither has false negatives:

* Split each name into three segments. After two edits, one segment is still intact, at nearly the
  same position in the other name (Li et al., "Pass-Join", VLDB 2011). This needs only a dozen
  signatures per name.
* A frequent segment, such as a common first name, can still produce an oversized block. Its names
  are instead joined on their deletion variants (up to two characters removed), which yields many
  more signatures but very few false positives.

Long names have too many deletion variants. Text shared by a whole block does not affect edit
distances within it, so it is stripped, and the search recurses on the shorter texts in each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.functions.times import ISO_DATE
from recordhub.operators.joins import lookup_join
from recordhub.scratch import checkpoint

MAX_DISTANCE = 2
MAX_BLOCK_NAMES = 32

# The number of deletion variants is quadratic in text length, and each row carries the full name.
# Cap their total size at what a name of this length would produce.
_LONGEST_FOR_DELETIONS = 128

# Possible positions of a segment in a name with `longer` more characters: (longer, segment, shift).
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(3)]
_PROBE_SEGMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_DISTANCE + 1)
    for segment, shifts in enumerate([[0], range(length_diff - 1, 2), [length_diff]])
    for shift in shifts
]


def find_similar_name_pairs(
    master: DataFrame, max_block_size: int = MAX_BLOCK_NAMES
) -> DataFrame:
    """Return one row (dob, name_a, name_b, distance) per pair, for ``dddd-dd-dd`` dates only."""
    valid_records = master.filter(
        F.col("dob").rlike(rf"\A{ISO_DATE}\z") & (F.col("name") != "")
    )
    names = checkpoint(valid_records.select("dob", "name").distinct())
    return _find_close_pairs(
        names.selectExpr("*", "0L AS crowd", "name AS text"), max_block_size
    ).distinct()


def _find_close_pairs(names: DataFrame, max_block_size: int) -> DataFrame:
    """Find name pairs with similar ``text`` in each block (``crowd``). May return duplicates."""
    segments = _build_segment_signatures(names, _INDEX_SEGMENTS)
    probes = _build_segment_signatures(names, _PROBE_SEGMENTS)
    variants_size = "pow(size, 2) * (length(name) - longer)"
    is_short = F.expr(f"size < 3 OR {variants_size} <= {_LONGEST_FOR_DELETIONS**3}")
    counts = segments.groupBy("signature", is_short.alias("short")).count()
    oversized_blocks = checkpoint(counts.filter(F.col("count") > max_block_size))
    [all_short] = oversized_blocks.agg(F.every("short")).first()
    if all_short is None:
        return _close_pairs(segments, probes)

    rare_segments = lookup_join(
        segments, oversized_blocks.select("signature"), "signature", "left_anti"
    )
    skewed_probes = lookup_join(
        probes, oversized_blocks.select("signature"), "signature", "left_semi"
    )
    variants = _generate_deletion_variants(
        skewed_probes.filter(is_short).select(names.columns).distinct()
    )
    pairs = _close_pairs(rare_segments, probes).union(_close_pairs(variants, variants))
    if all_short:
        return pairs
    return pairs.union(
        _find_close_pairs(
            checkpoint(_strip_shared_text(skewed_probes.filter(~is_short))),
            max_block_size,
        )
    )


def _build_segment_signatures(
    names: DataFrame, positions: list[tuple[int, int, int]]
) -> DataFrame:
    start = "size * segment div 3"
    end = "size * (segment + 1) div 3"
    signature = (
        "xxhash64(dob, crowd, size, segment, substring(text, before + 1, width))"
    )
    return (
        names.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, positions))})) AS (longer, segment, shift)",
        )
        .withColumn("size", F.expr("length(text) - longer"))
        .filter("size >= 0")
        .selectExpr(
            "*", f"int({start} + shift) AS before", f"int({end} - {start}) AS width"
        )
        .withColumn("signature", F.expr(signature))
    )


def _strip_shared_text(probes: DataFrame) -> DataFrame:
    """Remove each block's shared segment, common prefix and common suffix from its texts."""
    remainder = "left(text, before) || substring(text, before + width + 1)"
    remainders = probes.selectExpr(
        "dob", "name", "signature AS crowd", f"{remainder} AS text"
    )
    affix_lengths = remainders.groupBy("crowd").agg(
        F.expr(f"{_common_prefix_length('text')} AS head"),
        F.expr(f"{_common_prefix_length('reverse(text)')} AS tail"),
        F.expr("min(length(text)) AS shortest"),
    )
    middle = "substring(text, head + 1, length(text) - least(head + tail, shortest))"
    trimmed = lookup_join(remainders, affix_lengths, "crowd").withColumn(
        "text", F.expr(middle)
    )
    return trimmed.select(remainders.columns).distinct()


def _common_prefix_length(text: str) -> str:
    """Build SQL for a group's common prefix length, which equals that of its min and max values."""
    char_matches = (
        f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
    )
    return f"int(array_position(array_append({char_matches}, false), false) - 1)"


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    # Positions past the end delete nothing, which covers the zero- and one-deletion variants.
    variant = "left(text, i - 1) || substring(text, i + 1, j - i - 1) || substring(text, j + 1)"
    return (
        names.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, greatest(i, length(text)) + 1)) AS j")
        .selectExpr(f"xxhash64(dob, crowd, {variant}) AS signature", "dob", "name")
        # Repeated letters produce duplicate variants. The join reuses this shuffle.
        .repartition("signature", "dob")
        .distinct()
    )


def _close_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    # The hint keeps Spark from broadcasting a side whose size it estimated before the explode.
    candidates = right.selectExpr("signature", "dob", "name AS other").hint("merge")
    return (
        left.join(candidates, ["signature", "dob"])
        .filter("name != other")
        .selectExpr(
            "dob",
            "least(name, other) AS name_a",
            "greatest(name, other) AS name_b",
            f"levenshtein(name, other, {MAX_DISTANCE}) AS distance",
        )
        .filter("distance >= 0")
    )
