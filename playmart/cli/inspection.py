"""Read-only commands: data quality checks, batch listing, predefined queries and ad hoc SQL."""

from argparse import Namespace

from pyspark.sql import SparkSession

from playmart.cli import options
from playmart.quality import constraints
from playmart.queries.catalogue import discover_queries
from playmart.schemas import STAR_TABLES, TEXT_TABLES
from playmart.sources.scratch import snapshot
from playmart.warehouse import Warehouse


def check(spark: SparkSession, args: Namespace) -> int:
    """Check unique keys, required columns, text lengths and foreign keys; exit 1 on any violation.

    Null foreign keys are reported but are not violations, since a play may have no video.
    """
    warehouse = Warehouse.open(spark, args.warehouse)
    # List the fact files first so that a concurrent load cannot make fact rows appear orphaned.
    facts_df = warehouse.facts.read()
    dimension_dfs = warehouse.members()
    tables = {name: warehouse.star_tables()[name].read() for name in STAR_TABLES}
    text_tables = {name: warehouse.star_tables()[name].read() for name in TEXT_TABLES}
    checks = [
        (constraints.count_duplicate_keys(dimension_dfs), "NOT passed"),
        (constraints.count_nulls(tables), "NOT passed"),
        (constraints.profile_text_lengths(text_tables), "NOT passed"),
        (
            constraints.check_referential_integrity(facts_df, dimension_dfs),
            "orphan_rows > 0",
        ),
    ]
    status = 0
    for result_df, failure_condition in checks:
        report_df = snapshot(result_df)
        report_df.show(truncate=False)
        if not report_df.filter(failure_condition).isEmpty():
            status = 1
    return status


def batches(spark: SparkSession, args: Namespace) -> None:
    """List batches with their fact row and rejected hit counts, unfinished batches first."""
    warehouse = Warehouse.open(spark, args.warehouse)
    options.output_result(warehouse.batches().sort("finished", "batch_id"), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined read-only query on a warehouse or another directory of tables."""
    options.output_result(discover_queries()[args.name](spark, args.folder), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    warehouse = Warehouse.open(spark, args.warehouse)
    for name, table in warehouse.star_tables().items():
        table.read().createOrReplaceTempView(name)
    warehouse.quarantine.scan().createOrReplaceTempView("rejected_hits")
    options.output_result(spark.sql(args.statement), args)


def add_commands(subparsers) -> None:
    """Add this module's commands to the parser."""
    options.add_command(subparsers, check)
    options.add_output(options.add_command(subparsers, batches))

    parser = options.add_command(subparsers, query, on_warehouse=False)
    parser.add_argument(
        "folder", help="the folder that holds one <table>.parquet per table"
    )
    parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {options.get_docstring_summary(query_func)}"
        for name, query_func in discover_queries().items()
    )
    options.add_output(parser)

    parser = options.add_command(subparsers, sql)
    parser.add_argument("statement", help="such as: SELECT count(*) FROM fact_plays")
    options.add_output(parser)
