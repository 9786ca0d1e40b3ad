"""Detect license text in documents with MinHash LSH, using only built-in Spark functions.

Sliding windows of word shingles are hashed into band signatures, and a band that collides with one
from a template window makes that template a candidate. Candidates are verified by shingle
containment in the surrounding words. Window size depends on template length, so a one-line notice
is detected as reliably as a long clause. The texts are scanned once and never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from factorloom.llm.documents import KEY, document_key
from factorloom.llm.license_texts import STANDARD_TEMPLATES
from factorloom.operators.skew import salted_join
from factorloom.session import materialize

# Bounds the size of the broadcast band index, which has up to about 30 rows per template word.
MAX_TEMPLATE_WORDS = 100_000

# Word pattern for tokenizing templates, and the equivalent Java regex for Spark.
_WORD = re.compile(r"[^\W_]+")
_JAVA_WORD = r"[\p{L}\p{N}]+"

# (window size, stride) pairs measured in shingles, largest window first.
_WINDOW_TIERS = ((4, 2), (2, 1), (1, 1))
_BAND_ROWS = 2

# Words per passage, excluding overlap. Splitting texts into passages keeps row size bounded.
_PASSAGE_WORDS = 1024

_TEMPLATE_SCHEMA = (
    "struct<template: int, license: string, words: array<string>, width: int, own: int>"
)


class BandPlan(NamedTuple):
    """LSH parameters for templates of a given length."""

    shingle_words: int
    window: int
    stride: int
    bands: int


def plan_bands(
    n_words: int, shingle_words: int, threshold: float, miss: float
) -> BandPlan:
    """Choose LSH parameters for a template with a false negative rate of at most ``miss``.

    A match may have edited words as long as a ``threshold`` fraction of its shingles remain. The
    window is small enough that some windows lie entirely inside the match, and the best of those
    loses no more than the average number of shingles. This gives a lower bound on its Jaccard
    similarity to the aligned template window. A band's collision probability is that similarity
    raised to the number of rows per band.
    """
    width = min(shingle_words, n_words)
    n_shingles = n_words - width + 1
    window, stride = next(tier for tier in _WINDOW_TIERS if sum(tier) - 1 <= n_shingles)
    disjoint_windows = (n_shingles - stride + 1) // window
    max_changed = (
        n_shingles - math.ceil(threshold * n_shingles - 1e-9)
    ) // disjoint_windows
    collision_prob = ((window - max_changed) / (window + max_changed)) ** _BAND_ROWS
    n_bands = (
        math.ceil(math.log(miss) / math.log(1 - collision_prob)) if max_changed else 1
    )
    return BandPlan(width, window, stride, n_bands)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence of a ``(license, text)`` template in a document.

    The output has ``doc_id``, the document key (``doc``, ``variant``), ``license``, ``containment``
    (the fraction of template shingles matched) and the word range ``[first_word, end_word)``.
    A template shorter than a shingle is treated as one shingle. Among overlapping matches, only
    those with the highest containment are kept, including ties. See :func:`plan_bands` for ``miss``.

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved, and
    duplicate rows count as one document. Other columns are ignored. Empty input gives empty output.
    """
    tokenized = [(name, _WORD.findall(text.lower())) for name, text in templates]
    sizes = [len(words) for _, words in tokenized]
    if not (sizes and all(sizes) and sum(sizes) <= MAX_TEMPLATE_WORDS):
        raise ValueError(
            f"give templates that have words, {MAX_TEMPLATE_WORDS} in all at most"
        )
    if not (0.7 <= threshold <= 1 and 0 < miss < 1):
        raise ValueError("threshold must be from 0.7 to 1, and miss between 0 and 1")
    plans = [plan_bands(size, shingle_words, threshold, miss) for size in sizes]
    # Templates with the same window settings share a tier, which uses their largest band count.
    tiers = list({plan[:3]: plan for plan in sorted(plans)}.values())

    template_rows = [
        dict(
            template=i,
            license=name,
            words=words,
            width=plan.shingle_words,
            own=plan.window,
        )
        for i, ((name, words), plan) in enumerate(zip(tokenized, plans))
    ]
    # A single JSON literal keeps the query plan the same size regardless of template length.
    template_array = from_json(
        lit(json.dumps(template_rows)), f"array<{_TEMPLATE_SCHEMA}>"
    )
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(
        inline(template_array)
    )
    unit_stride_tiers = [tier._replace(stride=1) for tier in tiers]
    band_index = (
        _with_bands(
            templates_df.withColumns({"first": lit(0), "end": F.size("words")}),
            unit_stride_tiers,
        )
        .filter("shingle_words = width and window = own")
        .select(
            "signature",
            "template",
            col("at").alias("offset"),
            F.size("words").alias("size"),
        )
    )

    # A match may contain inserted words, so pad the compared range beyond the template's length.
    start = col("at") - col("offset")
    padding = ceil(col("size") * round(1 - threshold, 9)).cast("int")
    left = greatest(start - padding, lit(0))
    context = F.slice("words", left + 1, start + col("size") + padding - left).alias(
        "nearby"
    )
    candidates = (
        _with_bands(
            _split_passages(docs, id_col, text_col, margin=2 * max(sizes) + 2), tiers
        )
        .join(broadcast(band_index), "signature")
        .select("doc_id", *KEY, "template", (col("base") + left).alias("base"), context)
        .distinct()
    )
    return _resolve_overlapping_matches(
        _verify_candidates(candidates, templates_df, threshold)
    )


def licenses_per_document(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, ``n_matches`` and ``containment`` per ``docs`` row.

    ``matches`` is the output of :func:`find_licenses`. ``containment`` is the maximum over the
    document's matches, or 0 if it has none.
    """
    match_stats = matches.groupBy(*KEY).agg(
        sort_array(collect_set("license")).alias("licenses"),
        count("*").alias("n_matches"),
        F.max("containment").alias("containment"),
    )
    doc_keys = docs.select(col(id_col).alias("doc_id"), *document_key(id_col, text_col))
    return (
        salted_join(materialize(doc_keys), match_stats, KEY)
        .drop(*KEY)
        .withColumn("licenses", coalesce("licenses", array()))
        .fillna(0, ["n_matches", "containment"])
    )


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidates whose ``nearby`` words, at offset ``base``, meet the containment threshold."""
    template_shingles, context_shingles = (
        _shingles(col(name), col("width")) for name in ("words", "nearby")
    )
    in_template = transform(
        "present", lambda shingle: array_contains("wanted", shingle)
    )
    end_offset = F.size("nearby") + 1 - array_position(reverse(in_template), True)
    match_cols = {
        "first_word": col("base") + array_position(in_template, True) - 1,
        "end_word": col("base") + end_offset,
        "containment": F.size(array_intersect("wanted", "present")) / F.size("wanted"),
    }
    templates = broadcast(
        templates_df.withColumn("wanted", array_distinct(template_shingles))
    )
    joined = candidates.join(templates, "template").withColumn(
        "present", context_shingles
    )
    matches = joined.withColumns(match_cols).select(
        "doc_id", *KEY, "license", *match_cols
    )
    return matches.filter(col("containment") >= threshold)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the highest-containment matches in each overlapping group, one row per license."""
    doc_window = Window.partitionBy(*KEY).orderBy("first_word")
    prev_end = F.max("end_word").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        coalesce(prev_end, lit(0)) <= col("first_word"), col("first_word")
    )
    return (
        matches.withColumn("place", group_start)
        .withColumn("place", F.max("place").over(doc_window))
        .withColumn(
            "best", F.max("containment").over(Window.partitionBy(*KEY, "place"))
        )
        .filter("containment = best")
        .groupBy("doc_id", *KEY, "license", "containment", "place")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .drop("place")
    )


def _split_passages(
    docs: DataFrame, id_col: str, text_col: str, margin: int
) -> DataFrame:
    """Tokenize each text and split it into overlapping passages.

    A passage covers the windows starting in ``[first, end)`` and has ``margin`` extra words on each
    side. ``base`` is its word offset in the text.
    """
    words = regexp_extract_all(lower(text_col), lit(_JAVA_WORD), 0).alias("words")
    texts = docs.select(
        col(id_col).alias("doc_id"), *document_key(id_col, text_col), words
    )
    starts = sequence(
        lit(0), greatest(F.size("words") - 1, lit(0)), lit(_PASSAGE_WORDS)
    )
    start = col("start")
    base = greatest(start - margin, lit(0))
    # Explode first: slicing inside a lambda would copy the full word array for each passage.
    return texts.withColumn("start", explode(when(F.size("words") > 0, starts))).select(
        "doc_id",
        *KEY,
        base.alias("base"),
        (start - base).alias("first"),
        (least(start + _PASSAGE_WORDS, F.size("words")) - base).alias("end"),
        F.slice("words", base + 1, _PASSAGE_WORDS + 2 * margin).alias("words"),
    )


def _with_bands(passages: DataFrame, tiers: Sequence[BandPlan]) -> DataFrame:
    """Explode to one row per window and band, adding the window offset ``at`` and ``signature``.

    Spark fuses these steps into nested loops, so only rows that match a template are materialized.
    """
    offset = col("at")
    width = col("shingle_words")
    window = col("window")
    max_words = max(t.shingle_words for t in tiers)
    max_shingles = max(t.window for t in tiers)

    def hash_shingle(i: int) -> Column:
        word_hashes = (
            when(width > j, col("hashes")[offset + (i + j)]) for j in range(max_words)
        )
        return when(window > i, xxhash64(*word_hashes))

    def min_hash(band_row: int) -> Column:
        seed = (col("band") * _BAND_ROWS + band_row).cast("long")
        hashes = [
            when(isnotnull(s), xxhash64(col(s).bitwiseXOR(seed))) for s in shingles
        ]
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    shingles = {f"shingle_{i}": hash_shingle(i) for i in range(max_shingles)}
    tier_structs = (
        _literal_struct(**tier._asdict() | {"bands": [*range(tier.bands)]})
        for tier in tiers
    )
    return (
        passages.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("at", explode(sequence("first", col("end") - 1)))
        .select("*", inline(array(*tier_structs)))
        .filter(
            (offset % col("stride") == 0)
            & (offset + width + window - 1 <= F.size("hashes"))
        )
        .withColumns(shingles)
        .withColumn("band", explode("bands"))
        .withColumn("signature", xxhash64(window, *map(min_hash, range(_BAND_ROWS))))
    )


def _shingles(words: Column, width: Column) -> Column:
    """Return all shingles of ``width`` consecutive words."""
    starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
    return transform(starts, lambda i: array_join(F.slice(words, i, width), " "))


def _literal_struct(**fields) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
