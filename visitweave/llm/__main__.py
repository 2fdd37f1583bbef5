"""Command-line entry point: `python -m visitweave.llm QUERY --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from visitweave.llm import queries
from visitweave.session import start_session
from visitweave.storage import save_new_table

QUERIES = (
    queries.quality_verdicts,
    queries.quality_ablations,
    queries.predicted_languages,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.secrets,
    queries.token_counts,
    queries.source_mix,
    queries.source_mix_report,
    queries.mixed_documents,
    queries.shard_manifest,
    queries.packed_pieces,
    queries.conversation_repairs,
    queries.repaired_conversations,
    queries.shared_beginnings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and save its result."""
    parser = argparse.ArgumentParser(
        "visitweave.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder with the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    save_new_table(args.query(start_session(), args.data), args.output)


if __name__ == "__main__":
    main()
