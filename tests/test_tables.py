"""Tables that can be replaced while they are read, and tables named by a setting."""

import pytest

from textsift.sinks import tables
from textsift.sinks.tables import CatalogTable, JdbcTable, VersionedTable


@pytest.fixture
def table(tmp_path):
    return VersionedTable(str(tmp_path / "t"))


def ids(df):
    return sorted(r.id for r in df.collect())


def test_readers_see_old_or_new_rows(spark, table, monkeypatch):
    assert not tables.has_rows(spark, table)
    with pytest.raises(ValueError):
        tables.read_rows(spark, table)
    tables.append_rows(spark.range(3), table)
    tables.append_rows(spark.range(3, 5), table)
    before = tables.read_rows(spark, table)
    tables.replace_rows(before.where("id > 2").selectExpr("id", "id * 2 AS twice"), table)
    assert ids(before) == [0, 1, 2, 3, 4] and ids(tables.read_rows(spark, table)) == [3, 4]
    tables.append_rows(spark.range(9, 10), table)
    assert {tuple(r) for r in tables.read_rows(spark, table).collect()} == {(3, 6), (4, 8), (9, None)}

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionedTable, "publish", stop)  # rows are written, but no version names them
    for write in (tables.replace_rows, tables.append_rows):
        with pytest.raises(RuntimeError):
            write(spark.range(100), table)
    assert ids(tables.read_rows(spark, table)) == [3, 4, 9]


def test_a_named_part_is_added_once(spark, table):
    for n in (2, 50):
        tables.append_part(spark.range(n), table, "batch-0")
    assert ids(tables.read_rows(spark, table)) == [0, 1]


def test_a_setting_names_any_kind_of_table():
    login = {"user": "u", "driver": "d"}  # made up
    named = lambda text: tables.table_target(text, login)
    assert named("jdbc:mysql://host:1/db?a=b#alerts") == JdbcTable("jdbc:mysql://host:1/db?a=b", "alerts", login)
    assert named("catalog:a.b") == CatalogTable("a.b") and named("versions:/x") == VersionedTable("/x")
    assert named("/x/y") == "/x/y" and named(None) is None
    with pytest.raises(ValueError):
        named("jdbc:mysql://host/db")
