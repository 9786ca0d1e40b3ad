"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, regardless of their names. Empty input produces empty output.

Texts are never truncated for length. Only near-dedup removes duplicate rows; the other stages
process each copy identically. Null ids sort last, and nulls in other columns pass through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from factorloom.llm.byte_bpe import encode_texts
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.language import fit_language_model, identify_languages
from factorloom.llm.queries import multilingual_rank_path, read_corpus_table
from factorloom.llm.simhash import drop_near_duplicates
from factorloom.llm.suffix_dedup import remove_repeated_strings
from factorloom.session import build_session, materialize

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one language learned from ``lang``.

    Texts that are null, contain no letters or are mostly in an unknown script are dropped. If no
    row is labeled, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    is_accepted = col("n_foreign") < (1 - MIN_LANGUAGE_SHARE) * col("n_words")
    if model.languages:
        is_accepted &= col("score") >= MIN_LANGUAGE_SHARE
    return (
        identify_languages(_wrap_rows(docs), model).filter(is_accepted).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id per near-duplicate group.

    Null and blank texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of 100-byte substrings at character boundaries and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Null and empty texts pass through unchanged.
    """
    row = col("row")
    wrapped_df = _wrap_rows(docs).withColumn("row", row.withField("text", lit("")))
    deduped_df = remove_repeated_strings(
        wrapped_df, min_bytes=100, whole_characters=True
    )
    deduped_text = when(isnotnull("text"), col("kept").cast("string"))
    updated_row = row.withField("text", deduped_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(deduped_text).cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (col("n_removed") == 0) | deduped_text.rlike(r"\S")
    # Use explode instead of a filter so Spark does not evaluate the substring removal twice.
    return deduped_df.select(
        explode(when(should_keep, array(updated_row))).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_wrap_rows(docs), benchmark_df)
        .filter("not contaminated")
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, the packed ``token_ids`` and the ``decodes_exactly`` round-trip check.

    Null and empty texts have no tokens. Added columns overwrite input columns of the same name.
    """
    encoded_df = encode_texts(
        _wrap_rows(docs), multilingual_rank_path(), round_trip=True
    )
    decodes_exactly = col("decoded").cast("string") == coalesce("text", lit(""))
    row = col("row").withField("n_tokens", col("n_tokens"))
    row = row.withField("token_ids", col("token_ids")).withField(
        "decodes_exactly", decodes_exactly
    )
    return encoded_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
