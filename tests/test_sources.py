"""Sources: CSV text fidelity, SQLite tables and views in slices, staging replacement."""

import os
import sqlite3

import pytest

from sieve.sources.csv import has_quoted_line_breaks, read_csv
from sieve.sources.sqlite import list_tables, read_db_query, read_db_table
from sieve.sources.staging import StagingArea


def test_csv_keeps_text_exactly(spark, scratch):
    # A made-up CSV export for this test.
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,name,amount\n007,"a, b",+1.50\n8,"say ""hi""", 2\n9,,\n10,São Paulo,-0\n')
    assert not has_quoted_line_breaks(spark, path)
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert rows == [
        ("007", "a, b", "+1.50"), ("8", 'say "hi"', " 2"), ("9", None, None), ("10", "São Paulo", "-0"),
    ]


def test_csv_with_quoted_line_breaks(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,note\n1,"line one\nline two"\n2,plain\n')
    assert has_quoted_line_breaks(spark, path)
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert rows == [("1", "line one\nline two"), ("2", "plain")]


def _database(scratch):
    path = os.path.join(scratch, "src.sqlite")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE a (k TEXT, v TEXT)")
        conn.executemany("INSERT INTO a VALUES (?, ?)", [(str(i), "x" if i % 3 else "") for i in range(100)])
        conn.execute("CREATE TABLE b (n INTEGER, r REAL)")
        conn.execute("INSERT INTO b VALUES (4, 4.5)")
        conn.execute("CREATE VIEW a_view AS SELECT * FROM a")
    return path


def test_sqlite_tables_not_views_read_in_slices(spark, scratch):
    path = _database(scratch)
    assert list_tables(path) == ["a", "b"]
    df = read_db_table(spark, path, "a", slices=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 100
    filtered = read_db_table(spark, path, "a", where="v = 'x'", slices=3)
    assert filtered.count() == 66
    assert read_db_table(spark, path, "a", where="v = 'x'", slices=7).count() == 66
    assert [tuple(r) for r in read_db_table(spark, path, "b").collect()] == [("4", "4.5")]
    assert read_db_query(spark, path, "SELECT k FROM a WHERE k = '5'").count() == 1


def test_staging_replaces_schema_and_rows(spark, scratch):
    area = StagingArea(spark, scratch)
    first = spark.createDataFrame([(1, "a"), (2, "")], "n bigint, s string")
    second = spark.createDataFrame([("x",), ("x",)], "only string")
    assert area.stage(first, "target") == 2
    assert area.stage(second, "target") == 2
    assert area.stage(second, "target") == 2
    staged = area.read("target")
    assert staged.columns == ["only"] and staged.count() == 2
    assert [tuple(r) for r in area.read("target").collect()] == [("x",), ("x",)]


def _derby_table(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby-db;create=true"
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    stmt = conn.createStatement()
    stmt.execute("CREATE TABLE src (id INTEGER, name VARCHAR(20), amount DOUBLE)")
    for i in range(1, 101):
        name = "NULL" if i % 10 == 0 else f"'n{i}'"
        stmt.execute(f"INSERT INTO src VALUES ({i}, {name}, {i * 1.5})")
    conn.close()
    return f"jdbc:derby:{scratch}/derby-db"


def test_jdbc_table_in_slices_as_text(spark, scratch):
    from sieve.sources.jdbc import read_jdbc_table

    url = _derby_table(spark, scratch)
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = read_jdbc_table(spark, url, "src", partition_column="id", slices=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    rows = sorted((int(r.ID), r.NAME, r.AMOUNT) for r in df.collect())
    assert len(rows) == 100 and rows[0] == (1, "n1", "1.5") and rows[9] == (10, None, "15.0")
    single = read_jdbc_table(spark, url, "src", properties=props)
    assert single.count() == 100


def test_jdbc_staging_target_is_replaced(spark, scratch):
    from sieve.sources.jdbc import read_jdbc_table, stage_to_jdbc

    url = f"jdbc:derby:{scratch}/derby-target;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, s string")
    second = spark.createDataFrame([("x",)], "only string")
    stage_to_jdbc(first, url, "stage_target", props)
    stage_to_jdbc(second, url, "stage_target", props)
    back = read_jdbc_table(spark, url, "stage_target", properties=props)
    assert back.columns == ["only"] and [tuple(r) for r in back.collect()] == [("x",)]


def test_csv_row_with_surplus_fields_is_an_error(spark, scratch):
    # A made-up CSV export for this test.
    path = f"{scratch}/long.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('a,b\n1,"x,""y"", z"\n2\n')
    assert [tuple(r) for r in read_csv(spark, path).collect()] == [("1", 'x,"y", z'), ("2", None)]
    assert read_csv(spark, path).count() == 2
    with open(path, "a", encoding="utf-8") as handle:
        handle.write("3,4,5\n")
    with pytest.raises(Exception, match="more than 2 fields"):
        read_csv(spark, path).select("b").collect()
