"""Quality rules: word counts, repetition, and how well a text compresses.

Prose of a given length compresses to a narrow range of ratios. Far below lies repetitive text,
and far above lie encoded blobs and noise. Fixed chunks are judged as well as the whole, because a
repetitive half and a random half would average out.

Where that range lies depends on language and script, so it is learned from the whole corpus: for
each of those and each doubling of the length, from the median ratio and the median deviation from
it, which a minority of junk hardly moves. A band that rests on few texts leans on that of its whole
language, that one on all languages of its script, and those on wide fixed limits, which always hold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import hash_values, hash_rows, merge_spans, sliding_windows
from meterhouse.llm.cluster import ship_library
from meterhouse.llm.corpus import repartition_if_small, text_or_empty
from meterhouse.operators.skew import broadcast_if_small
from meterhouse.scratch import stage, staged

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
# White space, and the bytes that continue a UTF-8 character.
_NOT_WORD_CHARS = _WHITE_SPACE + bytes(range(0x80, 0xC0))

# The standard deviation of a normal distribution, in median absolute deviations.
_MAD_SCALE_FACTOR = 1.4826
# No text is longer than 2 GB.
_MAX_LENGTH_BIN = 31
_ALL_LENGTHS_BIN = -1

_LANGUAGE_KEYS = ["lang", "char_bytes"]
_BAND_KEYS = [*_LANGUAGE_KEYS, "bin"]

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_chunks",
)
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys(
            (*_COUNT_COLUMNS, "n_bytes", "char_bytes", "family"), pa.int64()
        ),
        **dict.fromkeys(("ratio", "outer_low", "outer_high"), pa.float64()),
        "chunk_ratios": pa.list_(pa.float64()),
        "base_fault": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """The limits by which a text is judged.

    ``bands`` lists (bytes, lowest ratio, highest ratio), a ratio being compressed over plain size.
    Limits are interpolated on the logarithm of the length and constant beyond the ends. The default
    leaves room for scripts of one to three bytes a letter, and shuts out Base64 from 1 KB on.

    Within those outer limits, bands are learned. A band reaches ``deviations_below`` and ``deviations_above``
    robust standard deviations, of at least ``min_deviation``, from the median log ratio of its texts. There
    is more room above, since names, numbers and foreign quotations all raise the ratio of sound prose. With
    n unrelated texts it has the weight n / (n + ``prior_texts``) against the pooled band that it leans on.
    """

    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (32, 0.50, 1.30),
        (128, 0.45, 1.08),
        (256, 0.40, 0.96),
        (512, 0.34, 0.84),
        (1024, 0.29, 0.76),
        (4096, 0.23, 0.68),
        (16384, 0.19, 0.63),
        (65536, 0.16, 0.60),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    prior_texts: float = 5.0
    deviations_below: float = 3.0
    deviations_above: float = 6.0
    min_deviation: float = 0.015

    def band(self, size: int) -> tuple[float, float]:
        """The lowest and highest ratio that a text of ``size`` bytes may have in any corpus."""
        sizes, lows, highs = zip(*self.bands)
        at, knots = np.log(max(size, 1)), np.log(sizes)
        return float(np.interp(at, knots, lows)), float(np.interp(at, knots, highs))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure each row's whole text, and say whether it is ``kept`` or else for what ``reason``.

    The counts are ``n_words``, the code points in them (``word_chars``), ``n_symbols`` of
    ``#*$%&|<>``, the lines with a word that equal an earlier one (``n_dup_lines``), and the words in
    windows that occur twice or more (``n_repeat_words``). Too few words or too many repeated ones
    set ``base_failed``. Otherwise the ``ratio`` must lie from ``min_ratio`` to ``max_ratio``, and the
    ``n_odd_chunks`` outside their own band must be few.

    A value exactly on a limit passes. A null or empty text has no words and a null ratio. Every row
    gets its own verdict, whether its id is null or repeated, and no rows give no rows. The bands are
    learned from all of ``docs``, by ``lang``; rows without one form a language of their own.
    Texts of any length are read whole, and other columns are ignored.
    """
    measured = stage(_with_quality_metrics(docs, F.col("doc_id"), rules))
    judged = _apply_quality_rules(measured, _fit_bands(measured, rules), rules)
    ratios = ("ratio", "min_ratio", "max_ratio")
    return judged.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "n_odd_chunks",
        *ratios,
        "base_failed",
        "kept",
        "reason",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all their columns.

    Texts are measured once, and only the ids and hashes of the rejected rows are joined back.
    """
    row_key = F.struct(
        "doc_id",
        F.xxhash64(text_or_empty(), F.expr(_language_sql(docs))).alias("content"),
    )
    with staged(
        _with_quality_metrics(docs, row_key.alias("row_key"), rules)
    ) as measured:
        judged = _apply_quality_rules(measured, _fit_bands(measured, rules), rules)
        rejected = stage(judged.where("NOT kept").select("row_key").distinct())
    rows = docs.select(row_key.alias("row_key"), F.struct("*").alias("original"))
    return rows.join(broadcast_if_small(rejected), "row_key", "left_anti").select(
        "original.*"
    )


def _language_sql(docs: DataFrame) -> str:
    return "nvl(string(lang), '')" if "lang" in map(str.lower, docs.columns) else "''"


def _with_quality_metrics(
    docs: DataFrame, carried: Column, rules: QualityRules
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def measure(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        found = [
            _compute_text_metrics(text.as_py(), rules, compressor)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(found, _METRICS_TYPE)

    ship_library(docs.sparkSession)
    # Marked so, the function is not evaluated a second time for a filter on its result.
    measures = measure.asNondeterministic()(text_or_empty())
    rows = repartition_if_small(docs).select(
        carried, *named_columns(lang=_language_sql(docs), measures=measures)
    )
    return rows.select(
        "*",
        "measures.*",
        *named_columns(bin="int(log2(greatest(measures.n_bytes, 1)))"),
    ).drop("measures")


def _fit_bands(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language, script and length bin, the ``band`` that judges a text and the ``chunk_band`` for its chunks.

    A band has a ``low`` and a ``high`` offset, and the weight that is ``left`` to the outer limits.
    """

    def blended(weight: str, mid: str, deviation: str, pooled: str) -> str:
        low = f"{mid} - {rules.deviations_below} * {deviation}"
        high = f"{mid} + {rules.deviations_above} * {deviation}"
        own = {"low": low, "high": high, "left": "0"}
        mixed = (
            f"{weight} * ({value}) + (1 - {weight}) * {pooled}.{name} AS {name}"
            for name, value in own.items()
        )
        return f"struct({', '.join(mixed)})"

    script = "OVER (PARTITION BY char_bytes)"
    with staged(_compute_offset_stats(measured, rules)) as cells:
        # Each well-known language has one vote, so a script's band is as broad as its languages differ.
        languages = cells.where(f"bin = {_ALL_LENGTHS_BIN}").select(
            "*",
            *named_columns(
                votes=f"sum(weight) {script}",
                mean=f"sum(weight * mid) {script} / sum(weight) {script}",
                mean_square=f"sum(weight * (mid * mid + deviation * deviation)) {script} / sum(weight) {script}",
                unlearned="struct(0D AS low, 0D AS high, 1D AS left)",
            ),
        )
        of_script = blended(
            "(votes / (votes + 1))",
            "mean",
            "sqrt(mean_square - mean * mean)",
            "unlearned",
        )
        pooled = languages.withColumn("of_script", F.expr(of_script)).select(
            *_LANGUAGE_KEYS,
            *named_columns(
                pooled=blended("weight", "mid", "deviation", "of_script"),
                bin=f"explode(sequence(0, {_MAX_LENGTH_BIN}))",
            ),
        )
        band = f"if(weight IS NULL, pooled, {blended('weight', 'mid', 'deviation', 'pooled')})"
        bands = pooled.join(cells, _BAND_KEYS, "left").select(
            *_BAND_KEYS, *named_columns(band=band)
        )
        chunk_band = F.max(
            F.when(F.col("bin") == rules.chunk_bytes.bit_length() - 1, F.col("band"))
        )
        return stage(
            bands.withColumn(
                "chunk_band", chunk_band.over(Window.partitionBy(*_LANGUAGE_KEYS))
            )
        )


def _compute_offset_stats(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """The median offset, its deviation and their weight, for each length bin of a language and for all together.

    A text's offset is the log of its ratio over the middle of its outer limits. Offsets are rounded to
    three places and counted, which bounds the state of the exact medians however many texts there are.
    """
    sound = measured.where(
        "base_fault IS NULL AND ratio BETWEEN outer_low AND outer_high"
    )
    # Copies and near copies count once, or a text with enough of them would set the norm.
    offset = "round(avg(ln(ratio / sqrt(outer_low * outer_high))), 3)"
    peers = sound.groupBy(*_BAND_KEYS, "family").agg(*named_columns(offset=offset))
    counts = peers.selectExpr(
        *_LANGUAGE_KEYS, f"explode(array(bin, {_ALL_LENGTHS_BIN})) AS bin", "offset"
    )
    counts = counts.groupBy(*_BAND_KEYS, "offset").agg(*named_columns(n="count(*)"))
    centered = counts.withColumn(
        "mid",
        F.expr("percentile(offset, 0.5, n)").over(Window.partitionBy(*_BAND_KEYS)),
    )
    spread_seen = f"greatest({_MAD_SCALE_FACTOR} * percentile(abs(offset - mid), 0.5, n), {rules.min_deviation})"
    # A deviation seen in few texts is uncertain, so about one standard error is added to it.
    return centered.groupBy(*_BAND_KEYS, "mid").agg(
        *named_columns(
            deviation=f"{spread_seen} * (1 + 1 / sqrt(sum(n)))",
            weight=f"sum(n) / (sum(n) + {rules.prior_texts}D)",
        )
    )


def _ratio_limits_sql(band: str, outer_low: str, outer_high: str) -> tuple[str, str]:
    """The lowest and highest ratio, as SQL. No band gives the outer limits."""
    middle = f"sqrt({outer_low} * {outer_high})"
    room = f"ln({outer_high} / {outer_low}) / 2"
    return (
        f"greatest({outer_low}, {middle} * exp({band}.low - {band}.left * {room}))",
        f"least({outer_high}, {middle} * exp({band}.high + {band}.left * {room}))",
    )


def _apply_quality_rules(
    measured: DataFrame, bands: DataFrame, rules: QualityRules
) -> DataFrame:
    low, high = _ratio_limits_sql("band", "outer_low", "outer_high")
    chunk_low, chunk_high = _ratio_limits_sql(
        "chunk_band", *(f"{limit!r}D" for limit in rules.band(rules.chunk_bytes))
    )
    reason = f"""CASE
        WHEN base_fault IS NOT NULL THEN base_fault
        WHEN ratio < min_ratio THEN 'repetitive'
        WHEN ratio > max_ratio THEN 'incompressible'
        WHEN 100 * n_odd_chunks > {rules.max_odd_chunk_percent} * n_chunks THEN 'odd_chunks' END"""
    odd_chunks = (
        "filter(chunk_ratios, chunk -> chunk < chunk_low OR chunk > chunk_high)"
    )
    return (
        measured.join(broadcast_if_small(bands), _BAND_KEYS, "left")
        .select(
            "*",
            *named_columns(
                min_ratio=low,
                max_ratio=high,
                chunk_low=chunk_low,
                chunk_high=chunk_high,
            ),
        )
        .select("*", *named_columns(n_odd_chunks=f"bigint(size({odd_chunks}))"))
        .select("*", *named_columns(reason=reason))
        .select(
            "*",
            *named_columns(base_failed="base_fault IS NOT NULL", kept="reason IS NULL"),
        )
    )


def _compute_text_metrics(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> dict:
    """Bytes a character tell scripts apart. The least hash of a window names a ``family`` of near copies."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = hash_rows(sliding_windows(hash_values(words), rules.repeat_window_words))
    repeated = _count_repeated_words(words, hashes, rules.repeat_window_words)
    word_chars = len(text.translate(None, _NOT_WORD_CHARS))

    low, high = rules.band(len(text))
    chunk_ratios = [
        len(compressor.compress(chunk)) / len(chunk)
        for chunk in _fixed_chunks(text, rules.chunk_bytes)
    ]

    faults = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * repeated > rules.max_repeat_percent * len(words),
    }
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "n_chunks": len(chunk_ratios),
        "n_bytes": len(text),
        "char_bytes": round(
            len(text.translate(None, _WHITE_SPACE)) / max(word_chars, 1)
        ),
        "family": int(hashes.min()) >> 1 if len(hashes) else None,
        "ratio": len(compressor.compress(text)) / len(text) if text else None,
        "outer_low": low,
        "outer_high": high,
        "chunk_ratios": chunk_ratios,
        "base_fault": next((name for name, found in faults.items() if found), None),
    }


def _fixed_chunks(text: bytes, size: int) -> list[memoryview]:
    """Chunks of exactly ``size`` bytes that cover the text, the last overlapping; none if it is shorter."""
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    return [memoryview(text)[start : start + size] for start in starts]


def _count_repeated_words(words: list[bytes], hashes: np.ndarray, width: int) -> int:
    """Hashes find the windows that may recur, and only those are compared word for word."""
    in_order = np.sort(hashes)
    recurring = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(recurring):
        return 0
    starts = np.flatnonzero(np.isin(hashes, recurring)).tolist()
    seen = Counter(b" ".join(words[start : start + width]) for start in starts)
    spans = (
        (start, start + width)
        for start in starts
        if seen[b" ".join(words[start : start + width])] > 1
    )
    return sum(stop - start for start, stop in merge_spans(spans))
