"""Check, profile and partition RDF text files, and work with the stores that result."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tripleshard.execution.scratch import materialize
from tripleshard.plans.audit import audit_store
from tripleshard.plans.design import Mode
from tripleshard.plans.partition_job import (
    PartitionJob,
    summarize_store,
    take_inventory,
)
from tripleshard.plans.profile import profile_dump
from tripleshard.queries.catalog import QUERIES
from tripleshard.session import create_submit_session
from tripleshard.sources.dump import INSTANCE_FORMATS, Dump
from tripleshard.sources.ntriples import export_ntriples, numbered_lines, validate_lines
from tripleshard.sources.store import PartitionStore
from tripleshard.sources.turtle import validate_turtle


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripleshard").setLevel(logging.INFO)
    command(create_submit_session(), **options)


def validate(
    spark: SparkSession, instance_path: str, instance_format: str, output: str
) -> None:
    """Store the triples of sound lines or statements, and quarantine what loading would drop, misread or refuse."""
    check = validate_turtle if instance_format == "turtle" else validate_lines
    with numbered_lines(spark, instance_path) as lines:
        check(lines, f"{output}/triples", f"{output}/quarantine").groupBy(
            "reason"
        ).count().show()


def profile(
    spark: SparkSession, instance_path: str, output: str, **options: Any
) -> None:
    """Store class metrics and link statistics, and show the most important classes."""
    metrics = profile_dump(Dump(spark, instance_path, **options), output)
    metrics.orderBy("importance", ascending=False).show(truncate=False)


def partition(spark: SparkSession, fragments: str | None, **options: Any) -> None:
    """Write an indexed store under BASE/DATASET/MODE/K, or finish one whose run was stopped."""
    try:
        job = PartitionJob(
            spark,
            **options,
            fragments=spark.read.parquet(fragments) if fragments else None,
        )
    except ValueError as error:
        sys.exit(f"tripleshard partition: {error}")
    report = materialize((take_inventory if fragments else summarize_store)(job.run()))
    report.df.orderBy("partition_id").show(report.rows, truncate=False)


def audit(
    spark: SparkSession, store_path: str, instance_path: str, instance_format: str
) -> None:
    """Check a store against the triples that it should hold, and fail if anything is missing or extra."""
    store = PartitionStore.open(spark, store_path)
    with Dump(spark, instance_path, None, instance_format).graph() as graph:
        report = materialize(audit_store(store, graph))
    report.df.orderBy("part", "partition_id").show(report.rows)
    if not report.df.where("n_missing + n_extra > 0").isEmpty():
        sys.exit(f"tripleshard audit: {store_path} differs from {instance_path}")


def export(spark: SparkSession, store_path: str, output: str) -> None:
    """Write each partition of a store as a folder of valid N-Triples, and quarantine what cannot be written so."""
    triples = PartitionStore.open(spark, store_path).partitions.read()
    export_ntriples(triples, output, folders_by=["partition_id"]).groupBy(
        "reason"
    ).count().show()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, keep: str | None
) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    if keep and "output" not in inspect.signature(QUERIES[name]).parameters:
        sys.exit(f"tripleshard query: {name} writes nothing to keep")
    result = (
        QUERIES[name](spark, data_dir, output=keep)
        if keep
        else QUERIES[name](spark, data_dir)
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripleshard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def options_of(
        command: Callable[..., None], **settings: Any
    ) -> Callable[..., argparse.Action]:
        options = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **settings,
        )
        options.set_defaults(command=command)
        return options.add_argument

    instances = {
        "dest": "instance_path",
        "required": True,
        "help": "file or folder of triples",
    }
    schema = {
        "dest": "schema_path",
        "help": "file or folder of triples between classes",
    }
    instance_format = {
        "dest": "instance_format",
        "choices": INSTANCE_FORMATS,
        "default": "text",
    }
    store = {"dest": "store_path", "required": True, "help": "folder of a store"}

    add = options_of(validate)
    add("--instances", **instances)
    add("--format", **instance_format | {"choices": ("text", "turtle")})
    add("--output", required=True, help="new folder for the triples and the quarantine")

    add = options_of(profile)
    add("--instances", **instances)
    add("--schema", **schema)
    add("--format", **instance_format)
    add("--output", required=True, help="folder for the profile")

    add = options_of(partition)
    add("--instances", **instances)
    add("--schema", **schema)
    add("--format", **instance_format)
    add("--mode", choices=[mode.value for mode in Mode])
    add("-k", type=int, help="number of partitions")
    add(
        "--fragments",
        help="Parquet table (partition_id, src, p, dst) to follow instead of --mode and -k",
    )
    add("--dataset", required=True, help="name of the data set")
    add("--base", required=True, help="folder that holds all data sets")
    add(
        "--profile",
        dest="profile_path",
        help="folder of a profile to share between runs",
    )
    add("--derive-schema", action="store_true", help="take the schema from the data")
    add("--single-home", action="store_true", help="keep each class in one partition")
    add(
        "--lossless",
        action="store_true",
        help="keep every triple, if need be in partition -1",
    )
    add("--capacity", type=int, help="balanced mode: class instances per partition")
    add(
        "--exclude",
        action="append",
        default=[],
        metavar="CLASS",
        help="balanced mode: never assign it",
    )
    add(
        "--centroid-contains",
        default="http",
        metavar="TEXT",
        help="text that a centroid must contain",
    )

    add = options_of(audit)
    add("--store", **store)
    add("--instances", **instances)
    add("--format", **instance_format)

    add = options_of(export)
    add("--store", **store)
    add("--output", required=True, help="new folder for the text")

    listing = "\n".join(
        f"  {name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in QUERIES.items()
    )
    add = options_of(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add("name", choices=QUERIES, metavar="NAME", help="one of the queries below")
    add("--data", dest="data_dir", required=True, help="folder of the tables")
    add(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    add(
        "--keep",
        metavar="FOLDER",
        help="folder for the store or files that the query writes, in place of scratch",
    )
    return parser
