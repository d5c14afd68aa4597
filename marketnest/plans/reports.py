"""Reports over whole tables: a pay guide, and the references that make published rows lose fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketnest.sources.schemas import SOURCE_SCHEMAS
from marketnest.sources.tables import SHARED_TABLES, SourceTables

QUARTILES = {"salary_p25": 0.25, "salary_median": 0.5, "salary_p75": 0.75}


def exact_quantiles(values: DataFrame, groups: list[str], value: str, quantiles: dict[str, float], count: str = "n") -> DataFrame:
    """Per group, the number of rows and exact quantiles of ``value``, interpolated between neighbours.

    Equal values are counted first, so a group costs one row for each distinct value and none is
    collected. NULL groups are groups of their own; rows with a NULL value don't count.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("__n"))
    group = Window.partitionBy(*groups)
    upto = F.sum("__n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counted.withColumn("__upto", upto).withColumn("__total", F.sum("__n").over(group))

    def at(place: Column) -> Column:
        """The value at a place, counted from 0."""
        return F.min(F.when(F.col("__upto") > place, F.col(value))).cast("double")

    def quantile(q: float) -> Column:
        place = (F.col("__total") - 1) * F.lit(q)
        low = at(F.floor(place))
        return low + (at(F.ceil(place)) - low) * F.max(place - F.floor(place))

    return placed.groupBy(*groups).agg(F.max("__total").alias(count), *(quantile(q).alias(name) for name, q in quantiles.items()))


def offer_salary_benchmark(offers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Salary quartiles of all offers by market, primary role of the offered job, and currency as stored."""
    roles = jobs.select(F.col("id").alias("job_id"), "primary_role_id")
    paid = offers.where("salary IS NOT NULL").select("market_id", "currency", "salary", "job_id").join(roles, "job_id", "left")
    return exact_quantiles(paid, ["market_id", "primary_role_id", "currency"], "salary", QUARTILES, "offers")


# The table whose id each foreign key holds, wherever a column has that name.
REFERENCES = {
    "candidate_id": "users", "employer_id": "users", "sender_id": "users", "user_id": "users", "company_id": "companies",
    "place_id": "places", "market_id": "markets", "fallback_market_id": "markets", "job_id": "jobs", "skill_id": "skills",
    "role_id": "roles", "bucket_id": "roles", "locale_id": "locales", "question_id": "candidate_questions",
    "auction_membership_id": "auction_memberships", "profile_id": "candidate_profiles",
}
# Rows in which a key means another table are not judged: profile_id of users that aren't candidates.
JUDGED = {("users", "profile_id"): "type = 'Candidate'"}
CHECKED_TABLES = ("users", "candidate_profiles", "companies", "places", "markets", "skills", "roles", "terms", "jobs", "auction_memberships",
                  "employments", "candidate_skill_selections", "offers", "job_links", "candidate_records")


def foreign_keys() -> list[tuple[str, str, str]]:
    """(table, column, table referred to) for every source table and column that ``REFERENCES`` names."""
    sources = [source for table in CHECKED_TABLES for source in SHARED_TABLES.get(table, (table,))]
    return [(source, f.name, REFERENCES[f.name]) for source in sources for f in SOURCE_SCHEMAS[source].fields if f.name in REFERENCES]


def broken_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key, how many rows were judged, how many are null, and how many equal no id.

    ``tables`` holds the ``CHECKED_TABLES`` by name; of the shared ones, ``source`` tells whose a
    row is. Columns: ``table_name, column_name, total, nulls, dangling``, one row for each key.

    Each table is read once and turned into (table referred to, id) rows: its own ids, and what
    its keys hold. They are counted before they are shuffled, so an id that many rows refer to
    costs one row per task and key.
    """
    keys = foreign_keys()
    entry = lambda key, target, value: F.struct(F.lit(key).alias("key"), F.lit(target).alias("target"), value.cast("bigint").alias("id"))

    def entries(table: str, source: str) -> Column:
        own = [entry(-1, source, F.col("id"))] if source in REFERENCES.values() else []
        for number, (name, column, target) in enumerate(keys):
            if name == source:
                held = entry(number, target, F.col(column))
                own.append(F.when(F.expr(JUDGED[source, column]), held) if (source, column) in JUDGED else held)
        return F.array(*own)

    def rows(table: str) -> DataFrame:
        sources = SHARED_TABLES.get(table, (table,))
        found = [s for s in sources if s in REFERENCES.values() or any(name == s for name, _, _ in keys)]
        if table in SHARED_TABLES:
            listed = reduce(lambda so_far, s: so_far.when(F.col("source") == s, entries(table, s)), found, F)
        else:
            listed = entries(table, table)
        return tables[table].select(F.inline(listed)).where("key IS NOT NULL")

    counted = reduce(DataFrame.unionAll, map(rows, CHECKED_TABLES)).groupBy("target", "id", "key").agg(F.count("*").alias("n"))
    # At most one row for each key and one for the id itself meet here.
    met = counted.groupBy("target", "id").agg(F.max(F.col("key") == -1).alias("exists"), F.collect_list(F.struct("key", "n")).alias("held"))
    sums = met.select("id", "exists", F.inline("held")).where("key >= 0").groupBy("key").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("id").isNotNull() & ~F.col("exists"), F.col("n"))).alias("dangling"))
    names = counted.sparkSession.createDataFrame([(k, table, column) for k, (table, column, _) in enumerate(keys)],
                                                 "key int, table_name string, column_name string")
    return names.join(sums, "key", "left").select("table_name", "column_name", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "nulls", "dangling")))


def offer_salary_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary quartiles of all offers."""
    t = SourceTables(spark, source_dir)
    return offer_salary_benchmark(t.offers, t.jobs)


def broken_reference_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and dangling foreign keys of an export."""
    t = SourceTables(spark, source_dir)
    return broken_reference_report({table: t.table(table) for table in CHECKED_TABLES})
