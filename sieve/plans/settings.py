"""A quality deployment described by a settings file.

The file is JSON with these parts. ``tables`` names the tables to check; each
may say which source table it comes ``from``, which ``columns`` it takes or
goes ``without``, a ``where`` condition on its rows, and whether it arrived as
``csv``. ``types`` declares INTEGER and REAL columns per table, which rules
read as numbers. ``freshness`` and ``completeness`` list the specs. Where the
tables are loaded from files, ``sources`` says which: ``csv`` maps source
tables to exports, and all others come from the first of ``databases`` that
has them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sieve.config import CompletenessSpec, FreshnessSpec
from sieve.sources.tables import read_tables

SHIPPED_SETTINGS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "settings.json")


@dataclass(frozen=True)
class Settings:
    tables: dict[str, dict]
    overlay: dict[str, tuple[str, ...]]
    freshness: tuple[FreshnessSpec, ...]
    completeness: tuple[CompletenessSpec, ...]
    csv_files: dict[str, str]
    databases: tuple[str, ...]

    @property
    def csv_tables(self) -> frozenset[str]:
        return frozenset(name for name, table in self.tables.items() if table.get("csv"))

    def checks(self) -> dict:
        """The arguments of ``run_checks`` that these settings decide."""
        return {
            "overlay": self.overlay,
            "csv_tables": self.csv_tables,
            "freshness_specs": self.freshness,
            "completeness_specs": self.completeness,
        }

    def reading(self) -> dict[str, str]:
        """Per table, everything that decides how its rows and text are read."""
        return {
            name: json.dumps([table, sorted(self.overlay.get(name, ()))], sort_keys=True) for name, table in self.tables.items()
        }

    def read(self, spark: SparkSession, folder: str) -> dict[str, DataFrame]:
        """The configured tables of ``folder``; those whose source is absent are left out."""
        return self.views(read_tables(spark, folder, {t.get("from", name) for name, t in self.tables.items()}, required=False))

    def views(self, sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """The configured tables, made from the given source tables."""
        found = {}
        for name, table in self.tables.items():
            df = sources.get(table.get("from", name))
            if df is None:
                continue
            if "where" in table:
                df = df.where(table["where"])
            found[name] = df.select(*table.get("columns", df.columns)).drop(*table.get("without", ()))
        return found


def load_settings(spark: SparkSession, path: str = SHIPPED_SETTINGS) -> Settings:
    """Read a settings file from the local disk or, given a URI, from the store it names."""
    if "://" in path:
        text = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as handle:
            text = handle.read()
    declared = json.loads(text)
    numeric = {
        table: tuple(c for c, kind in columns.items() if str(kind).upper() in ("INTEGER", "REAL"))
        for table, columns in declared.get("types", {}).items()
    }
    return Settings(
        declared["tables"],
        numeric,
        tuple(FreshnessSpec(**spec) for spec in declared.get("freshness", ())),
        tuple(CompletenessSpec(**spec) for spec in declared.get("completeness", ())),
        declared.get("sources", {}).get("csv", {}),
        tuple(declared.get("sources", {}).get("databases", ())),
    )
