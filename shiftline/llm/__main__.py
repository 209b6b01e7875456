"""Run a corpus query over a data folder and write its result as Parquet."""

import inspect
from argparse import ArgumentParser

from shiftline.llm import queries
from shiftline.session import build_session


def main() -> None:
    """Run one query; the master and other Spark settings come from ``spark-submit``."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(prog="python -m shiftline.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of the input datasets")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.name](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
