"""Run a built-in query or job: ``python -m spark_explain NAME DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from spark_explain.catalog import discover_queries
from spark_explain.session import get_session
from spark_explain.sources.published import JobOutput


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and print the first rows of its result."""
    queries = discover_queries()
    query_help = "\n".join(
        f"  {name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m spark_explain",
        epilog=f"names:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.add_argument(
        "data_dir", help="the folder with the input tables, as <table>.parquet"
    )
    parser.add_argument(
        "--output", help="where to write; streams and incremental jobs resume from it"
    )
    parser.add_argument("--master", help="a Spark master, if spark-submit names none")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    query = queries[args.name]
    if "output" in inspect.signature(query).parameters:
        result_df = query(spark, args.data_dir, output=args.output)
    else:
        result_df = query(spark, args.data_dir)
        if args.output:
            result_df = JobOutput(spark, args.output, args.name).publish(
                args.name, result_df
            )
    result_df.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
