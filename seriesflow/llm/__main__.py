"""Run a corpus query on a folder of Parquet tables and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from seriesflow.llm import queries
from seriesflow.session import get_spark_session
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, writing its result to ``<output>/result`` and any state to ``<output>/state``."""
    parser = argparse.ArgumentParser(prog="seriesflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and query is not queries.read_corpus_table
        ):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, help="folder of Parquet tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the results"
            )
    options = parser.parse_args(argv)

    spark = get_spark_session()
    has_state = "output" in inspect.signature(options.query).parameters
    state_kwargs = {"output": f"{options.output}/state"} if has_state else {}
    with scratch_scope(spark):
        overwrite_table(
            options.query(spark, options.data, **state_kwargs),
            f"{options.output}/result",
        ).show()


if __name__ == "__main__":
    main()
