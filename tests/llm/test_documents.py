"""Tests that distinct texts remain separate documents when their IDs are duplicated or null."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, sha2

from factorloom.llm.sentence_dedup import remove_repeated_sentences
from factorloom.llm.simhash import drop_near_duplicates
from factorloom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Return two unrelated texts whose 32-bit hashes collide.

    Such a collision is almost certain when 300,000 rows share one ID.
    """
    digests = (sha2(col("id").cast("string"), bits) for bits in (256, 512))
    texts_df = spark.range(300_000).select(concat(*digests).alias("text"))
    pairs_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    return tuple(pairs_df.filter("a < b").select("a", "b").sort("a").first())


@pytest.mark.parametrize("remove", [remove_repeated_sentences, remove_repeated_strings])
def test_hash_collision_does_not_remove_unique_text(spark, lookalikes, remove):
    duplicate_text, unique_text = lookalikes
    actual = remove(
        documents(
            spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
        )
    ).collect()
    removed_counts = {(row.doc_id, row.text): row.n_removed for row in actual}
    assert removed_counts == {
        (1, duplicate_text): 0,
        (None, duplicate_text): len(duplicate_text),
        (None, unique_text): 0,
    }


def test_near_dedup_keeps_unrelated_texts_with_same_id(spark, lookalikes):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(7, text) for text in lookalikes])
    )
    assert tuple(sorted(row.text for row in deduplicated_df.collect())) == lookalikes
