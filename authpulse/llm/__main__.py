"""Generate a corpus report from a directory of tables: ``python -m authpulse.llm REPORT TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from authpulse.llm import queries
from authpulse.scaling.scratch import scratch_scope
from authpulse.session import build_session

REPORTS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.byte_bpe_digests,
    queries.token_file_index,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m authpulse.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "tables", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        args.report(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
