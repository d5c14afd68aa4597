"""Command line: run the publishing run or the nightly search-document chain.

    spark-submit --py-files marketnest.zip marketnest/__main__.py publish --source <export> --catalog <root>
    python -m marketnest refresh --source <export> --output <folder> [--as-of YYYY-MM-DD]
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from marketnest import settings
from marketnest.plans import publish, search
from marketnest.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the command line."""
    parser = argparse.ArgumentParser(prog="marketnest")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build and write every concept as a Parquet snapshot")
    pub.add_argument("--source", required=True, help="folder of the source export")
    pub.add_argument("--catalog", required=True, help="catalog root; one folder per concept")
    pub.add_argument("--concepts", default=",".join(publish.PUBLISH_ORDER), help="comma-separated concept names")
    pub.add_argument("--activities-by-date", action="store_true", help="lay the activities snapshot out by event date")
    ref = sub.add_parser("refresh", help="candidate concept, search documents, JSON and bulk-load files")
    ref.add_argument("--source", required=True, help="folder of the source export")
    ref.add_argument("--output", required=True, help="folder for documents, json and bulk outputs")
    for p in (pub, ref):
        p.add_argument("--as-of", default=None, help="run date YYYY-MM-DD (default: the session's or the snapshot date)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, str]:
    """Run one command; return the paths written."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or build_session(f"marketnest-{args.command}")
    as_of = settings.as_of_date(spark, args.as_of)
    if args.command == "publish":
        names = [n for n in args.concepts.split(",") if n]
        written = publish.publish_concepts(spark, args.source, args.catalog, as_of, names, args.activities_by_date)
    else:
        written = search.candidate_document_refresh(spark, args.source, args.output, as_of)
    print(json.dumps({"as_of": as_of.isoformat(), "written": written}))
    return written


if __name__ == "__main__":
    main()
