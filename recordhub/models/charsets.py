"""Character set detection for files that are not UTF-8 and have no byte order mark (BOM).

Files with a known encoding provide reference character and bigram frequencies for the folder. The
words in each remaining file are decoded with every candidate encoding, and the candidate with the
most probable bigrams is selected. Language-independent spelling heuristics cover bigrams missing
from the reference data, and each candidate's frequency in the folder acts as a prior for files
with little evidence.
"""

from __future__ import annotations

import codecs
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.operators.joins import lookup_join
from recordhub.scratch import checkpoint, stage
from recordhub.sources import encoding as encodings
from recordhub.sources.folder import RawFolder
from recordhub.sources.outline import CodeUnitView
from recordhub.sources.scan import TEXT_FORMATS
from recordhub.sources.tasks import flat_map

# Candidate encodings, most common first. The initial prior of the nth candidate is proportional
# to 1 / n^2.
LEGACY_CHARSETS = (
    "windows-1252",
    "latin-1",
    "iso-8859-15",
    "windows-1250",
    "iso-8859-2",
    "windows-1251",
    "koi8-r",
    "iso-8859-5",
    "ibm866",
    "windows-1253",
    "windows-1254",
    "windows-1255",
    "windows-1256",
    "windows-1257",
    "cp850",
    "macintosh",
    "shift_jis",
    "euc-jp",
    "gbk",
    "big5",
    "euc-kr",
)

# Penalty factors for bigrams that are rare in any language. The first matching pattern applies.
_UNLIKELY_BIGRAMS = {
    r"[\p{C}&&\P{ASCII}]": 1e-2,
    r"\p{IsLatin}[\p{L}&&\P{IsLatin}]|[\p{L}&&\P{IsLatin}]\p{IsLatin}": 1e-3,
    r"[\p{S}\p{No}&&\P{ASCII}]\p{L}|[\p{L}\p{S}][\p{S}\p{No}&&\P{ASCII}]": 1e-3,
    r"\p{Ll}\p{Lu}": 1e-2,
    r"[\p{IsLatin}&&\P{ASCII}]{2}|[\uff61-\uff9f]": 1e-1,
    r"\p{Lu}{2}": 0.5,
}

# Base probability of an unseen character, assuming about 30 letters or 5,000 Han/Hangul characters.
_LETTER_CHANCE, _SIGN_CHANCE = 1 / 30, 1 / 5_000
_HAN_HANGUL_PATTERN = r"[\p{IsHan}\p{IsHangul}]"

# A single control character may be a stray byte, so score its two bigrams like a rare letter's.
_C1_CONTROL_PATTERN = r"[\x80-\x9f]"
_STRAY_PAIRS, _STRAY_RELIEF = 2, 5

_NON_ASCII_RUN = re.compile(r"[^\x00-\x7f]+")

# No candidate uses bytes below "0" in multibyte characters, so words can be split before decoding.
_WORD_BREAKS = bytes.maketrans(bytes(range(0x30)), b" " * 0x30)

# Python objects are far larger than the words they hold, so work in batches to limit memory use.
_CHUNK_BYTES, _WORDS_AT_ONCE = 1 << 18, 1 << 14

_DECODING_SCHEMA = (
    "file_name STRING, offset BIGINT, given STRING, encoding STRING, rank INT, "
    "pairs MAP<STRING, INT>"
)


def choose_encodings(
    raw_folder: RawFolder, candidates: Sequence[str] = LEGACY_CHARSETS
) -> DataFrame:
    """Return one row (file_name, encoding, origin, confidence) per text file.

    A BOM or valid UTF-8 takes precedence, followed by the encoding declared in ``raw_folder`` if it
    is a valid candidate for the file. Only a declared encoding has origin ``given`` rather than
    ``detected``. Otherwise the encoding is inferred, and ``confidence`` is the probability of its
    decoded text among all candidate decodings. Files with no valid candidate are omitted.
    """
    decodings = stage(_decode_with_candidates(raw_folder, candidates))
    file_window = Window.partitionBy("file_name")
    known_rank = F.expr("if(rank < 0 OR encoding = given, rank, NULL)")
    valid_candidates = checkpoint(
        decodings.groupBy("file_name", "given", "encoding", "rank")
        .count()
        .withColumn("n_ranges", F.max("count").over(file_window))
        .filter("count = n_ranges AND encoding IS NOT NULL")
        .withColumn("known", F.min(known_rank).over(file_window))
    )
    known = valid_candidates.filter("rank = known")
    ambiguous = valid_candidates.filter("known IS NULL")

    def explode_bigrams(file_candidates: DataFrame) -> DataFrame:
        selected = lookup_join(
            decodings, file_candidates, ["file_name", "rank"], "left_semi"
        )
        return selected.selectExpr(
            "file_name", "encoding", "rank", "explode(pairs) AS (pair, n)"
        )

    reference_counts = checkpoint(
        explode_bigrams(known).groupBy("pair").agg(F.sum("n").alias("seen"))
    )
    log_probs = _bigram_log_probs(
        explode_bigrams(ambiguous).select("pair").distinct(), reference_counts
    )
    control_count_sql = (
        f"least(sum(if(pair RLIKE r'{_C1_CONTROL_PATTERN}', n, 0)), {_STRAY_PAIRS})"
    )
    scores = checkpoint(
        lookup_join(explode_bigrams(ambiguous), log_probs, "pair", "inner")
        .groupBy("file_name", "encoding", "rank")
        .agg(
            F.expr(
                f"sum(n * log_chance) + {control_count_sql} * {_STRAY_RELIEF} AS score"
            )
        )
    )
    resolved = known.selectExpr(
        "file_name",
        "encoding",
        "if(rank < 0, 'detected', 'given') AS origin",
        "1D AS confidence",
    )
    return resolved.unionByName(
        _select_best_encoding(scores, known).withColumn("origin", F.lit("detected"))
    )


def _select_best_encoding(scores: DataFrame, known: DataFrame) -> DataFrame:
    """Select each file's best encoding, using a prior estimated in a first pass over all files."""
    file_window = Window.partitionBy("file_name")
    initial_prior = F.pow(F.col("rank") + 1, -2)
    # Candidates that decode to the same text have the same score, so sum their probabilities.
    same_text_window = Window.partitionBy("file_name", "score")

    def with_confidence(df: DataFrame) -> DataFrame:
        likelihood = F.exp(F.col("score") - F.max("score").over(file_window))
        df = df.withColumn("weight", F.col("prior") * likelihood)
        confidence = F.sum("weight").over(same_text_window) / F.sum("weight").over(
            file_window
        )
        return df.withColumn("confidence", confidence)

    votes = with_confidence(scores.withColumn("prior", initial_prior)).select(
        "rank", "confidence"
    )
    votes = votes.union(known.selectExpr("rank", "1D")).groupBy("rank")
    priors = votes.agg((F.round(F.sum("confidence"), 6) + initial_prior).alias("prior"))
    best = F.expr("max((round(confidence, 9) AS confidence, -rank, encoding)) AS best")
    selected = (
        with_confidence(scores.join(priors, "rank")).groupBy("file_name").agg(best)
    )
    return selected.select("file_name", "best.encoding", "best.confidence")


def _decode_with_candidates(
    raw_folder: RawFolder, candidates: Sequence[str]
) -> DataFrame:
    """Count character bigrams in the distinct non-ASCII words, per byte range and valid encoding.

    Unicode has rank -1. Each range also emits a row with a null encoding, used to count the ranges.
    """
    location = raw_folder.location
    range_bytes = raw_folder.range_bytes

    def decode_range(file_name: str, encoding: str | None, offset: int) -> Iterator:
        with location.open(file_name) as stream:
            file = CodeUnitView(stream)
            if (start := file.line_start(offset, offset + range_bytes)) is None:
                return
            end = file.line_start(offset + range_bytes, file.size) or file.size
            word_batches = _non_ascii_words(_chunks(file, start, end))
        yield file_name, offset, encoding, None, None, None
        for rank, charset in enumerate(
            ["utf-8", *(() if file.marked else candidates)], -1
        ):
            if all(encodings.fits([batch], charset) for batch in word_batches):
                texts = (f" {batch.decode(charset)} " for batch in word_batches)
                counts = Counter(chain.from_iterable(map(_pairs, texts)))
                row = (
                    file_name,
                    offset,
                    encoding,
                    file.marked or charset,
                    rank,
                    list(counts.items()),
                )
                yield _as_batch(row) if len(word_batches) > 1 else row

    work_bytes = sum(raw_folder.work_bytes.get(fmt, 0) for fmt in TEXT_FORMATS)
    return flat_map(
        raw_folder.ranges(raw_folder.files(*TEXT_FORMATS), work_bytes),
        decode_range,
        _DECODING_SCHEMA,
        256,
    )


def _chunks(file: CodeUnitView, start: int, end: int) -> Iterator[bytes]:
    """Read a byte range in chunks, transcoding to UTF-8 if the file has a BOM."""
    chunks = (
        file.read(pos, min(pos + _CHUNK_BYTES, end))
        for pos in range(start, end, _CHUNK_BYTES)
    )
    if not file.marked:
        return chunks
    return map(
        str.encode,
        codecs.iterdecode(chunks, encodings.get_codec(file.marked), "replace"),
    )


def _non_ascii_words(chunks: Iterable[bytes]) -> list[bytes]:
    """Return the distinct non-ASCII words as space-delimited batches."""
    word_arrays, partial_word = [], b""
    for chunk in chain(chunks, [b" "]):
        complete_words, _, partial_word = (
            partial_word + chunk.translate(_WORD_BREAKS)
        ).rpartition(b" ")
        word_arrays.append(
            pa.array(
                set(filterfalse(bytes.isascii, complete_words.split())),
                pa.large_binary(),
            )
        )
    words = pa.chunked_array(word_arrays).unique()
    starts = range(0, len(words), _WORDS_AT_ONCE)
    return [
        b" ".join(words.slice(start, _WORDS_AT_ONCE).to_pylist()) for start in starts
    ]


def _as_batch(row: tuple) -> pa.RecordBatch:
    """Wrap a large row in its own record batch so the worker emits it without buffering."""
    *values, bigram_counts = row
    columns = [
        *([value] for value in values),
        pa.array([bigram_counts], pa.map_(pa.string(), pa.int32())),
    ]
    return pa.record_batch(
        columns, ["file_name", "offset", "given", "encoding", "rank", "pairs"]
    )


def _pairs(text: str) -> Iterator[str]:
    """Yield bigrams containing a non-ASCII character. ``text`` must start and end with a space."""
    for match in _NON_ASCII_RUN.finditer(text):
        for i in range(match.start() - 1, match.end()):
            yield text[i : i + 2]


def _bigram_log_probs(bigrams: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """Estimate log P(second character | first) per bigram, as a decimal so that sums are exact."""
    char_columns = {
        "before": F.substring("pair", 1, 1),
        "after": F.substring("pair", 2, 1),
    }
    reference_chars = reference_counts.withColumns(char_columns)
    for side in char_columns:
        totals = reference_chars.groupBy(side).agg(F.sum("seen").alias(f"seen_{side}"))
        bigrams = lookup_join(
            bigrams.withColumn(side, char_columns[side]), totals, side
        )
    non_ascii_total = (
        reference_chars.filter("ascii(after) > 127")
        .selectExpr("coalesce(sum(seen), 0)")
        .scalar()
    )

    penalty_cases = " ".join(
        f"WHEN pair RLIKE r'{pattern}' THEN {penalty}D"
        for pattern, penalty in _UNLIKELY_BIGRAMS.items()
    )
    unigram_prob = (
        f"if(ascii(after) < 128, {_LETTER_CHANCE}D, 0.8D * seen_after / (all_seen + 50) "
        f"+ if(after RLIKE r'{_HAN_HANGUL_PATTERN}', {_SIGN_CHANCE}D, {_LETTER_CHANCE}D))"
    )
    bigram_prob = f"(seen / (seen_before + 5) + {unigram_prob}) / 2 * CASE {penalty_cases} ELSE 1D END"
    return (
        bigrams.join(reference_counts, "pair", "left")
        .fillna(0)
        .withColumn("all_seen", non_ascii_total)
        .selectExpr("pair", f"CAST(ln({bigram_prob}) AS DECIMAL(8, 4)) AS log_chance")
    )
