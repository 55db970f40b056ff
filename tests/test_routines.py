"""Stored routines must persist across sessions and read the latest published table version."""

import subprocess
import sys

import pytest

from rollbook.plans import routines
from rollbook.sources import files
from tests.support import Stopped, assert_rows

SQL_ONLY_SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print([spark.sql(statement).collect() for statement in sys.argv[1:]][-1][0][0])
"""


def test_open_sessions_see_published_versions_but_not_incomplete_writes(
    spark, make_source, tmp_path, monkeypatch
):
    install_dir = f"{tmp_path}/it's home"
    reader_session = spark.newSession()
    functions_df = routines.install_routines(
        spark, make_source(mytable=[(1, 2)]), install_dir, "followed"
    )
    query = "SELECT followed.value_parity(), followed.value_insert_statement(1)"
    expected_initial = [("TRUE", "INSERT INTO MyTable (id, val) VALUES (1, 2);")]
    assert functions_df.filter("function LIKE '%followed.%'").count() == 3
    assert_rows(reader_session.sql(query), expected_initial)

    def fail_publish(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(files, "publish_text", fail_publish)
        routines.publish_values(spark, make_source(mytable=[(1, 5)]), install_dir)
    assert_rows(reader_session.sql(query), expected_initial)

    for table_rows, expected_parity in (([(2, 3)], "FALSE"), ([], "EQUAL")):
        routines.publish_values(spark, make_source(mytable=table_rows), install_dir)
        assert_rows(
            reader_session.sql(query),
            [(expected_parity, "Error: ID 1 not found in MyTable.")],
        )


def test_reinstall_replaces_definitions_across_sessions_and_processes(
    spark, make_source, tmp_path
):
    install_dir = f"{tmp_path}/home"
    with pytest.raises(FileNotFoundError):
        routines.read_installed_statements(spark, install_dir)
    query = "SELECT renewed.value_insert_statement(1)"
    for value, table_name in ((2, "MyTable"), (9, "Archive")):
        routines.install_routines(
            spark, make_source(mytable=[(1, value)]), install_dir, "renewed", table_name
        )
        expected = f"INSERT INTO {table_name} (id, val) VALUES (1, 2);"
        assert_rows(spark.newSession().sql(query), [(expected,)])
        assert_rows(spark.sql(query), [(expected,)])

    command = [
        sys.executable,
        "-c",
        SQL_ONLY_SCRIPT,
        *routines.read_installed_statements(spark, install_dir),
        query,
    ]
    assert (
        subprocess.check_output(command, cwd=tmp_path, text=True, timeout=300).strip()
        == expected
    )
