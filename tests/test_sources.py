"""Source scans: declared schemas, optional tables and export listings."""

from marketnest.sources.schemas import ACTIVITIES
from marketnest.sources.tables import SourceTables, listed_tables, read_optional_table, read_table


def test_declared_schema_is_used(spark, sf001):
    assert read_table(spark, sf001, "activities").schema == ACTIVITIES


def test_optional_tables_by_listing_and_by_probing(spark, sf001):
    present = listed_tables(spark, sf001)
    assert {"users", "activities", "offers"} <= present and "educations" not in present
    t = SourceTables(spark, sf001)
    assert t.optional("educations") is None and t.optional("users") is not None
    assert t.users is t.table("users")
    assert read_optional_table(spark, sf001, "educations") is None


def test_other_layouts_fall_back_to_probing(spark, sf001, tmp_path):
    layout = "{root}/tables/{table}"
    assert listed_tables(spark, sf001, layout) is None
    spark.range(3).write.parquet(str(tmp_path / "tables" / "shortlistings"))
    t = SourceTables(spark, str(tmp_path), layout=layout)
    assert t.optional("shortlistings") is not None and t.optional("educations") is None


def test_run_date_comes_from_the_session(spark, sf001):
    import datetime as dt
    from marketnest import settings
    from marketnest.plans import activities as A
    pinned = settings.pinned_run_date()
    settings.pin_run_date(None)
    assert settings.as_of_date(spark) == dt.date(2027, 1, 1)
    default_rows = A.trailing_days_activities_job(spark, sf001).count()
    spark.conf.set(settings.AS_OF_CONF, "2026-12-15")
    try:
        assert settings.as_of_date(spark) == dt.date(2026, 12, 15)
        assert A.trailing_days_activities_job(spark, sf001).count() > default_rows
    finally:
        spark.conf.unset(settings.AS_OF_CONF)
    try:
        assert settings.as_of_date(spark) == dt.datetime.now(dt.timezone.utc).date()
        settings.pin_run_date("2026-11-30")
        assert settings.index_run_time(spark) == "2026-11-30 06:00:00"
    finally:
        settings.pin_run_date(pinned)
        spark.conf.set(settings.AS_OF_CONF, "2027-01-01")
    assert settings.as_of_date(spark, "2026-01-02") == dt.date(2026, 1, 2)
