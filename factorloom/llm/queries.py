"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    substring_index,
    transform,
    when,
)

from factorloom.llm import chat, multi_index, warc
from factorloom.llm.byte_bpe import encode_texts
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.language import fit_language_model, identify_languages
from factorloom.llm.licenses import find_licenses, licenses_per_document
from factorloom.llm.sentence_dedup import remove_repeated_sentences
from factorloom.llm.simhash import near_duplicate_groups
from factorloom.llm.suffix_dedup import remove_repeated_strings
from factorloom.session import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def multilingual_rank_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the multilingual BPE rank file. The directory defaults to TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_sentences(_read_texts(spark, data_dir))
    return deduplicated.select(*_removal_metrics(), col("kept").alias("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(held_out, lit(False)).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    n_spans = F.size("lang_spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "n_words", n_spans
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to the shared scratch directory and list the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = warc.read_warc(
        warc.write_warc(pages, new_scratch_path(spark, "archives"))
    )
    headers = col("headers")
    # Compute size and digest from the payload for responses. Revisit records have no payload,
    # so use the original response's values from their headers.
    is_revisit = headers["warc-type"] == "revisit"
    size = when(is_revisit, col("http_headers")["content-length"].cast("long"))
    digest = when(is_revisit, substring_index(headers["warc-payload-digest"], ":", -1))
    return records.select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        size.otherwise(length("payload")).alias("payload_bytes"),
        digest.otherwise(sha2("payload", 256)).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document metrics for removing 100-byte substrings that also occur earlier."""
    return remove_repeated_strings(_read_texts(spark, data_dir)).select(
        *_removal_metrics()
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document."""
    docs = _read_texts(spark, data_dir)
    doc_licenses = licenses_per_document(docs, find_licenses(docs))
    return doc_licenses.withColumn("licenses", array_join("licenses", ","))


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for every twentieth embedding id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(multi_index.select_valid_vectors(embeddings))
    queries = index.entries.filter(col("id") % 20 == 0)
    return multi_index.search(
        index, queries, k, multi_index.estimate_nprobe(index, queries, k)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    hex_hash = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id", hex_hash, "component_id"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    return encode_texts(
        docs, rank_file or multilingual_rank_path(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(
    turns: DataFrame, template: chat.ChatTemplate = chat.STANDARD_TEMPLATE
) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text used for the loss.

    Pagination is disabled because each digest needs the whole conversation in one row.
    """
    line_break = lit("\n")
    lines = transform(
        "turns", lambda t: concat(t["role"], line_break, t["text"], line_break)
    )
    loss_text = array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    return (
        chat.format_conversations(turns, template, page_turns=None)
        .withColumns(
            {
                "turns": template.parse(col("text")),
                "loss": template.unescaped(loss_text),
            }
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
            isnull("first_error").alias("in_order"),
            "is_closed",
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _removal_metrics() -> list[Column | str]:
    return [
        "doc_id",
        (octet_length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
