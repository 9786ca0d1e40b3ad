"""Test the text readers, the table store and the shared checkpoint directory."""

import datetime as dt
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import upper

from factorloom import session
from factorloom.sources.schemas import INDEX_FILE, SECURITY_LINES
from factorloom.sources.text import parse_delimited, read_delimited, read_whitespace
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    only_one_partition_used,
    setting,
)

KEY_VALUE_SCHEMA = "k long, v string"


@pytest.fixture
def schema(spark):
    return make_df(spark, "permno long, trade_date string, prc double", []).schema


def test_every_line_is_skipped_rejected_or_parsed(spark, schema):
    # Synthetic lines: two headers, two blanks, then valid, truncated, unparseable, empty, too long.
    texts = ["PERMNO\tdate\tPRC", "PERMNO\t\t\t\t", "", "  "]
    texts += ['1\t "x" \t2.5', "2.0", "2.5\t\tC", "\t\t", "3\tx\t1\t"]
    lines = make_df(
        spark, SECURITY_LINES, [(i, "f", text) for i, text in enumerate(texts)]
    )
    parsed, rejected = parse_delimited(lines, schema, ["PERMNO", "date", "PRC"])
    assert sorted(parsed.drop("file_name").collect()) == [
        (4, 1, ' "x" ', 2.5),
        (5, 2, None, None),
        (6, None, None, None),
        (7, None, None, None),
    ]
    assert rejected.collect() == [(8, "f", texts[8])]


def test_read_delimited_resolves_columns_by_header(spark, schema, tmp_path):
    (tmp_path / "a.txt").write_text(
        "PRC\tOTHER\tdate\tPERMNO\r\n-1.5\tx\t2000/01/31\t7\r\n"
    )
    assert read_delimited(spark, str(tmp_path), schema).rows.collect() == [
        (7, "2000/01/31", -1.5)
    ]

    (tmp_path / "b.txt").write_text("PERMNO\tdate\tPRC\n8\t2000/01/31\t2\n")
    with pytest.raises(Exception, match="header differs"):
        read_delimited(spark, str(tmp_path), schema).rows.collect()

    (tmp_path / "c.txt").write_text("PERMNO\tdate\n")
    with pytest.raises(ValueError, match="prc"):
        read_delimited(spark, str(tmp_path / "c.txt"), schema)


@pytest.mark.parametrize("split_bytes", [40, 1 << 20])
def test_skips_malformed_headers_and_numbers_rejected_lines(
    spark, schema, tmp_path, split_bytes
):
    # Synthetic files whose repeated headers are truncated or have a trailing tab.
    header = "PERMNO\tdate\tPRC"
    valid = "1\td\t2"
    too_long = "1\td\t2\t3"
    body = [valid, "PERMNO\tda", too_long, "", f"{header}\t"] * 9
    (tmp_path / "a").write_text("\n".join([header, *body]))
    (tmp_path / "b").write_text("\n".join(["", header, too_long]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        parsed, rejected = read_delimited(spark, str(tmp_path), schema)
        assert parsed.collect() == [(1, "d", 2.0)] * 9
        actual = sorted(
            (name[-1], line_id, text) for line_id, name, text in rejected.collect()
        )
    assert actual == [
        *(("a", 4 + 5 * i, too_long) for i in range(9)),
        ("b", 3, too_long),
    ]


def test_read_whitespace_preserves_line_order_across_splits(
    spark, tmp_path, either_route
):
    path = tmp_path / "index.txt"
    path.write_text(
        "  caldt  vwretd\n" + "".join(f" d \t {i}  x\n" for i in range(200))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        df = read_whitespace(spark, str(path), INDEX_FILE)
        assert sorted(df.collect()) == [(i + 2, "d", i) for i in range(200)]


@pytest.mark.parametrize("partition_by", [[], ["d", "k"]])
def test_store_round_trips_types_and_edge_case_values(spark, store, partition_by):
    rows = [(1, dt.date(1925, 12, 31), math.nan, ""), (None, None, -math.inf, " é\t")]
    rows.append((2, None, None, None))
    df = make_df(spark, "k long, d date, x double, t string", rows)
    for input_df in (df, df.limit(0)):
        store.write("t", input_df, partition_by)
        assert_same_rows(store.read("t"), input_df)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    original = store.write("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    store.write("t", store.read("t").withColumn("v", upper("v")))
    assert store.read("t").collect() == [(1, "A")]
    assert (
        original.collect()
        == spark.read.parquet(*store.superseded("t")).collect()
        == [(1, "a")]
    )


def test_failed_write_or_check_leaves_table_unchanged(spark, store):
    def failing_check(_):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        store.write("t", spark.range(1), check=failing_check)
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")

    store.write("t", spark.range(3))
    with pytest.raises(Exception, match="half-way"):
        store.write(
            "t",
            spark.range(0, 99, 1, 4).filter("assert_true(id < 90, 'half-way') is null"),
        )
    assert collect_column(store.read("t"), "id", "id") == [0, 1, 2]


@pytest.mark.parametrize("layout", ["0", "coalesce(k % 2, -1)", "pmod(hash(k), 50)"])
def test_upsert_inserts_updates_and_deletes(spark, store, layout):
    replayed, expected = {2: "x", 3: None}, {}
    batches = [{1: "a", 2: "b", 3: "c", None: "d"}, replayed, replayed, {}]
    for batch in [
        *batches,
        {None: "y", 3: "z", 4: "new"},
        dict.fromkeys([None, 1, 2, 3, 4]),
    ]:
        store.upsert(
            "t",
            make_df(spark, KEY_VALUE_SCHEMA, list(batch.items())),
            ["k"],
            layout,
            "v is not null",
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(
            store.read("t"), make_df(spark, KEY_VALUE_SCHEMA, list(expected.items()))
        )


def test_table_preserves_partitioning_and_unaffected_partitions(spark, store):
    store.replace("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]), "k % 2")
    with only_one_partition_used(store, t=1):
        store.upsert("t", make_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]), ["k"], "k % 3")
    assert sorted(store.read("t", [1]).collect()) == [(1, "a"), (3, "c")]
    assert spark.read.parquet(*store.superseded("t")).collect() == [(1, "a")]
    with pytest.raises(ValueError, match="not being replaced"):
        store.replace("t", make_df(spark, KEY_VALUE_SCHEMA, [(4, "d")]), "k % 2", [1])


def test_read_returns_latest_version(spark, store):
    for count in range(1, 13):
        store.write("t", spark.range(0, count, 1, 1))
    assert store.read("t").count() == 12 and len(store.superseded("t")) == 11


def test_table_tracks_last_committed_batch_id(spark, store):
    assert not store.has_batch("t", 0)
    for batch_id in (1, -1):
        store.upsert(
            "t",
            make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]),
            ["k"],
            "0",
            batch=batch_id,
        )
    assert [store.has_batch("t", batch_id) for batch_id in range(3)] == [
        True,
        True,
        False,
    ]


def test_intermediate_results_use_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_DIR))
    paths_before = set(shared_dir.glob("*/rows-*"))
    materialized = session.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rows-*")) - paths_before and materialized.count() == 3
    assert str(shared_dir) in session.new_scratch_path(spark, "t")


def test_only_short_lived_results_are_cleaned_up(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_DIR))
    long_lived_df = session.materialize(spark.range(3))
    paths_before = set(shared_dir.glob("*/rows-*"))
    with session.short_lived_results(spark):
        assert session.materialize(long_lived_df).count() == 3
    assert (
        set(shared_dir.glob("*/rows-*")) == paths_before and long_lived_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
