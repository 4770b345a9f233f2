"""Command line of the warehouse jobs, for ``spark-submit`` or ``python -m lakemart``.

Subcommands:

* ``refresh`` - landing CSV exports to bronze, the nine silver tables and the
  gold mart, stored below ``--warehouse``; prints the stored row counts.
  With ``--max-loss 0.1`` a load in which any table has lost more than that
  share of its rows is refused: nothing is replaced, and the exit code is 1.
* ``merge`` - load all export files of one folder into one bronze table.
* ``silver-table`` - rebuild one silver table from its bronze table; an
  unknown table name is an error (non-zero exit).
* ``gold`` - rebuild the customer sales mart from the stored silver tables.
* ``stage`` - run the bronze, silver or gold stage alone, from what the stage
  before it has stored.
* ``sql`` - answer a SQL statement over the stored tables, named such as
  ``dw_gold.dm_vendas_clientes``.
* ``erase`` - erase people from every stored table, bronze, silver and gold.
* ``top-spenders`` - print the ten biggest-spending mart rows of a state.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and shared folders are whatever ``spark-submit`` or the cluster sets.
"""

from __future__ import annotations

import argparse
import csv
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakemart", description="Marketplace warehouse jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="landing files to bronze, silver and gold")
    refresh.add_argument("--landing", required=True, help="folder of CSV exports")
    refresh.add_argument("--warehouse", required=True, help="shared folder holding the three layers")
    refresh.add_argument("--as-of", default=None, help="reference date of recency (default: today)")
    refresh.add_argument("--parallel-tables", type=int, default=4)
    refresh.add_argument("--max-loss", type=float, default=None,
                         help="largest share of its rows that a table may lose (default: not checked)")
    merge = sub.add_parser("merge", help="load the export files of one folder into one bronze table")
    merge.add_argument("--exports", required=True, help="folder of CSV exports, which names the table")
    merge.add_argument("--warehouse", required=True)
    table = sub.add_parser("silver-table", help="rebuild one silver table from bronze")
    table.add_argument("--warehouse", required=True)
    table.add_argument("--table", required=True, help="raw table name, such as shop_orders")
    gold = sub.add_parser("gold", help="rebuild the customer sales mart from silver")
    gold.add_argument("--warehouse", required=True)
    gold.add_argument("--as-of", default=None)
    stage = sub.add_parser("stage", help="run one stage of the refresh alone")
    stage.add_argument("stage", choices=["bronze", "silver", "gold"])
    stage.add_argument("--landing", default=None, help="folder of CSV exports, for the bronze stage")
    stage.add_argument("--warehouse", required=True)
    stage.add_argument("--as-of", default=None)
    question = sub.add_parser("sql", help="answer a SQL statement over the stored tables")
    question.add_argument("statement")
    question.add_argument("--warehouse", required=True)
    question.add_argument("--output", default=None, help="new folder for the answer as Parquet (default: print it as CSV)")

    erase = sub.add_parser("erase", help="erase people from every stored table")
    erase.add_argument("--persons", required=True, help="text file with one customer_unique_id per line")
    erase.add_argument("--warehouse", required=True)
    erase.add_argument("--as-of", default=None)
    top = sub.add_parser("top-spenders", help="the biggest-spending mart rows of a state")
    top.add_argument("--warehouse", required=True)
    top.add_argument("--state", default="SP")
    top.add_argument("-n", type=int, default=10)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    from lakemart.plans import erasure, guard, mart, refresh
    from lakemart.sources import landing
    from lakemart.sources.store import TableStore

    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "stage" and args.stage == "bronze" and args.landing is None:
        parser.error("the bronze stage needs --landing")
    spark = spark or SparkSession.builder.appName(f"lakemart-{args.command}").getOrCreate()
    store = TableStore(spark, args.warehouse)
    if args.command == "refresh" and args.max_loss is not None:
        load = guard.guarded_refresh(store, landing.read_landing(spark, args.landing), args.max_loss, args.as_of)
        for table in load:
            print(f"{table.table_name}: {table.stored_rows} rows stored before, {table.new_rows} in the load")
        refused = guard.too_small(load, args.max_loss)
        if refused:
            print(f"load refused, nothing replaced; too few rows in {', '.join(refused)}", file=sys.stderr)
            return 1
    elif args.command == "merge":
        out = landing.merge_exports(store, args.exports)
        print(f"{out.count()} rows in columns {', '.join(out.columns)}")
    elif args.command == "refresh":
        refresh.warehouse_refresh(store, args.landing, args.as_of, args.parallel_tables).show(100, truncate=False)
    elif args.command == "silver-table":
        store.create_layers()
        out = refresh.silver_table_refresh(store, store.layer_source("dw_bronze"), args.table)
        print(f"dw_silver.{args.table}: {out.count()} rows")
    elif args.command == "gold":
        out = refresh.gold_refresh(store, args.as_of)
        print(f"dw_gold.{refresh.MART_TABLE}: {out.count()} rows")
    elif args.command == "stage":
        refresh.stage_refresh(store, args.stage, args.landing, args.as_of)
        refresh.stored_tables(store).show(100, truncate=False)
    elif args.command == "sql":
        store.register_views()
        answer = spark.sql(args.statement)
        if args.output:
            answer.write.parquet(args.output)
        else:  # rows come one partition at a time, however many there are
            out = csv.writer(sys.stdout)
            out.writerow(answer.columns)
            out.writerows(answer.toLocalIterator())
    elif args.command == "erase":
        persons = spark.read.text(args.persons).toDF("customer_unique_id")
        erasure.erase_persons(store, persons, args.as_of).show(1_000, truncate=False)
        for folder in erasure.leftover_versions(store):
            print(f"left by an earlier run, remove it to complete the erasure: {folder}")
    else:
        mart.top_spenders(store.read("dw_gold", refresh.MART_TABLE), args.state, args.n).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
