"""Write one of the standard reports for a corpus directory: ``python -m tillroll.llm``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillroll.llm.queries import REPORTS
from tillroll.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(
        "python -m tillroll.llm", description="Write a report on a corpus."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    reports[args.report](start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
