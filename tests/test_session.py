"""Test the configuration that the library applies to a caller-provided SparkSession."""

import pytest

from factorloom import TableStore

FIELDS = "spark.sql.codegen.maxFields"
METHOD = "spark.sql.codegen.hugeMethodLimit"


def test_write_applies_tuning_and_restores_session_config(spark, tmp_path, monkeypatch):
    session, captured_configs = spark.newSession(), []
    session.conf.unset(METHOD)
    session.conf.set(FIELDS, "77")

    def get_codegen_config():
        return session.conf.get(FIELDS), session.conf.get(METHOD, None)

    def failing_write(*_):
        captured_configs.append(get_codegen_config())
        raise OSError("disk full")

    monkeypatch.setattr(TableStore, "_stage", failing_write)
    with pytest.raises(OSError, match="disk full"):
        TableStore(session, str(tmp_path)).write("table", session.range(1))
    assert captured_configs == [("77", "8000")]
    assert get_codegen_config() == ("77", None)
