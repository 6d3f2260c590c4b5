"""Run a built-in corpus query: ``python -m tillroll.llm token_counts --data-dir corpus/``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import queries
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.QUERIES}
    parser = argparse.ArgumentParser(
        prog="tillroll.llm",
        description="Corpus preparation on Spark.",
        epilog="\n".join(
            f"{name:22}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; otherwise its first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](spark or build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
