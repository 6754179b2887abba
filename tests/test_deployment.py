"""Load, check, alert and dashboard from one settings file, started one by one from the command line."""

import json
import os
import sqlite3

import pytest
from sieve.operators.logs import OUTBOX, LogStore
from sieve.sources.sqlite import list_tables, read_db_query, read_db_table

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture
def database(scratch):
    """A table in two files, another in one of them. All rows are made up for the test."""
    folder = os.path.join(scratch, "shop.db")
    os.makedirs(folder)
    for part, prices in enumerate((["1", "-2", ""], ["3", None])):
        with sqlite3.connect(os.path.join(folder, f"part-{part}.sqlite")) as conn:
            conn.execute("CREATE TABLE items (item TEXT, price TEXT)")
            conn.executemany("INSERT INTO items VALUES (?, ?)", [(f"{part}-{i}", p) for i, p in enumerate(prices)])
            if part:
                conn.execute("CREATE TABLE stores (store TEXT)")
                conn.execute("CREATE VIEW cheap AS SELECT * FROM items WHERE price < '2'")
    return folder


def test_a_table_in_several_files(spark, database):
    assert list_tables(database) == ["items", "stores"]
    for slices in (1, 2, 7):
        assert sorted(r.item for r in read_db_table(spark, database, "items", slices=slices).collect()) == ["0-0", "0-1", "0-2", "1-0", "1-1"]
    assert read_db_table(spark, database, "stores").count() == 0
    with pytest.raises(Exception, match="one database file"):
        read_db_query(spark, database, "SELECT 1 AS one").collect()
