import os

import duckdb
import pytest

from marketnest.plans import reference_sql, reports
from marketnest.sources.tables import SHARED_TABLES
from tests.conftest import data_root
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_salary_benchmark_matches_reference_sql(spark, export):
    root = os.path.join(data_root(), export)
    assert_same_rows(reports.offer_salary_benchmark_job(spark, root), root, reference_sql("offer_salary_benchmark"))


def test_quantiles_lie_between_neighbours(spark):
    """Made-up salaries: one group of a single value, one with a null group key, one with ties."""
    rows = [("a", 5), ("b", None), ("b", 10), ("b", 20), (None, 1), (None, 1), (None, 1), (None, 9)]
    found = reports.exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", {"low": 0.25, "top": 0.9}).collect()
    assert {r.g: (r.n, r.low, round(r.top, 6)) for r in found} == {"a": (1, 5, 5), "b": (2, 12.5, 19), None: (4, 1, 6.6)}


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_broken_references_match_a_query_for_each_key(spark, export):
    root = os.path.join(data_root(), export)
    con = duckdb.connect()

    def rows(source):
        table = next((t for t, names in SHARED_TABLES.items() if source in names), source)
        return f"(SELECT * FROM read_parquet('{root}/{table}.parquet')" + (f" WHERE source = '{source}')" if table != source else ")")

    def plain(source, column, target):
        judged = " WHERE type = 'Candidate'" if column == "profile_id" else ""
        return con.execute(f"SELECT count(*), count(*) FILTER ({column} IS NULL), count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN "
                           f"(SELECT id FROM {rows(target)})) FROM {rows(source)}{judged}").fetchone()

    found = {(r.table_name, r.column_name): (r.total, r.nulls, r.dangling) for r in reports.broken_reference_report_job(spark, root).collect()}
    assert found == {(source, column): plain(source, column, target) for source, column, target in reports.foreign_keys()}
    assert len(found) == 46 and sum(dangling for *_, dangling in found.values()) > 0


def test_every_key_has_a_row_even_without_rows(spark):
    tables = {t: reports.SourceTables(spark, os.path.join(data_root(), "sf0.001")).table(t).where("false") for t in reports.CHECKED_TABLES}
    found = reports.broken_reference_report(tables).collect()
    assert len(found) == 46 and {(r.total, r.nulls, r.dangling) for r in found} == {(0, 0, 0)}
