"""Run one corpus operator with its production settings, and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from claimsieve.llm import queries
from claimsieve.session import build_session
from claimsieve.storage import write_table

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeated_spans,
    queries.embedding_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m claimsieve.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--parquet", required=True, help="folder of tables as <name>.parquet"
        )
        subparser.add_argument("--out", required=True, help="output folder")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_table(args.job(build_session(args.master), args.parquet), args.out)


if __name__ == "__main__":
    main()
