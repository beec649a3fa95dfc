"""Command line: ``python -m petrel JOB ...`` or ``spark-submit petrel/__main__.py JOB ...``.

    python -m petrel ingest CONFIG.json [--base-dir DIR] [--parse-dates]
    python -m petrel billing EVENTS_DIR FREE_LIST_DIR TOP_TARGET
    python -m petrel graph-load DOCS_DIR SCHEMAS_PARQUET STORE_DIR [--schema-name NAME] [--batch N]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="petrel")
    sub = parser.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="run one ingest config")
    ing.add_argument("config")
    ing.add_argument("--base-dir", default=None, help="folder that relative config paths start from")
    ing.add_argument("--parse-dates", action="store_true", help="parse declared date columns")
    bill = sub.add_parser("billing", help="rate events, print the total, write the top payers")
    bill.add_argument("events")
    bill.add_argument("free_list")
    bill.add_argument("top_target")
    graph = sub.add_parser("graph-load", help="load XML documents into a graph store")
    graph.add_argument("docs")
    graph.add_argument("schemas", help="Parquet table of (schema_id, name, xsd)")
    graph.add_argument("store")
    graph.add_argument("--schema-name", default="records_strict")
    graph.add_argument("--batch", type=int, default=1)
    graph.add_argument("--on-invalid", choices=["fail", "quarantine"], default="fail",
                       help="whether an invalid document stops the load or is set aside")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"petrel-{args.job}").getOrCreate()
    if args.job == "ingest":
        from petrel.plans.ingest import job_ingest

        text = spark.read.text(args.config, wholetext=True).first()[0]
        print(job_ingest(spark, text, args.base_dir, parse_dates=args.parse_dates))
    elif args.job == "billing":
        from petrel.plans.billing_job import job_billing

        result = job_billing(spark, args.events, args.free_list, args.top_target)
        result.total.show()
        result.calls_per_hour.show(25)
    else:
        from petrel.operators.property_graph import GraphStore
        from petrel.plans.protein_graph import load_documents
        from petrel.sources.xml_documents import read_xml_documents

        docs = read_xml_documents(spark, args.docs, args.batch)
        schemas = spark.read.parquet(args.schemas)
        result = load_documents(spark, docs, schemas, GraphStore(spark, args.store),
                                schema_name=args.schema_name, on_invalid=args.on_invalid)
        print(f"published version {result.version}; rejected {result.rejects.count()} documents")
    return 0


if __name__ == "__main__":
    sys.exit(main())
