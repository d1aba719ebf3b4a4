"""``python -m loanlens.llm <report> <tables> <output>`` runs a built-in report and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from loanlens.llm import queries
from loanlens.session import build_session
from loanlens.sources import filesystem

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m loanlens.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(report)}" for name, report in REPORTS.items()
        ),
    )
    parser.add_argument("report", choices=REPORTS, metavar="report")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output_path", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session(f"loanlens {options.report}")
    filesystem.require_absent(spark, options.output_path)
    REPORTS[options.report](spark, options.data_dir).write.parquet(options.output_path)


if __name__ == "__main__":
    main()
