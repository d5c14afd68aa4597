"""Offer jobs: the offers concept and its payload form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest.functions.json_fields import row_to_payload
from marketnest.operators.nesting import embed, embed_flat
from marketnest.session import new_run_folder
from marketnest.sinks.snapshots import read_snapshot, write_snapshot
from marketnest.sources.payloads import parse_inferred
from marketnest.sources.tables import SourceTables


def _with_offer_id(offers: DataFrame) -> DataFrame:
    return offers.select(F.col("id").alias("offer_id"), *offers.columns)


def concept_offers(offers: DataFrame, companies: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every offer whose company and auction membership both exist, flattened.

    Columns: ``offer_id`` (= ``id``), every offer column, ``company_X`` for every company
    column but ``id`` (which equals ``company_id``), ``membership_X`` for every membership
    column. Offers with a NULL or dangling company or membership are dropped. Both keys
    are unique, so no offer repeats.
    """
    with_company = embed_flat(_with_offer_id(offers), companies, "company_id", prefix="company_", how="inner", skip=["id"])
    return embed_flat(with_company, memberships, "auction_membership_id", prefix="membership_", how="inner")


def concept_offers_nested(offers: DataFrame, companies: DataFrame, memberships: DataFrame) -> DataFrame:
    """The same offers with the company and membership as nested structs."""
    with_company = embed(_with_offer_id(offers), companies, "company_id", "company", how="inner")
    return embed(with_company, memberships, "auction_membership_id", "membership", how="inner")


def offer_payloads(offers: DataFrame, companies: DataFrame, memberships: DataFrame) -> DataFrame:
    """The nested offers concept as one JSON ``payload`` per offer."""
    nested = concept_offers_nested(offers, companies, memberships)
    return nested.select(row_to_payload(*nested.columns).alias("payload"))


def concept_offers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the offers concept, publish it as a Parquet snapshot, return the snapshot."""
    t = SourceTables(spark, source_dir)
    root = new_run_folder(spark, "catalog")
    write_snapshot(concept_offers(t.offers, t.companies, t.auction_memberships), root, "offers")
    return read_snapshot(spark, root, "offers")


def concept_payload_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize the nested offers concept to JSON payloads, then parse them back with a
    schema merged over all rows (timestamps come back as text, as in any JSON ingest)."""
    t = SourceTables(spark, source_dir)
    payloads = offer_payloads(t.offers, t.companies, t.auction_memberships)
    return parse_inferred(payloads, new_run_folder(spark, "payload-staging"))
