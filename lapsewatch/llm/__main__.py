"""Write the result of one ready-made corpus query as Parquet."""

import argparse
from collections.abc import Sequence

from lapsewatch.llm import queries
from lapsewatch.session import create_session_builder

QUERIES = (
    queries.quality_verdicts,
    queries.simhash_classes,
    queries.repeated_passages,
    queries.personal_data,
    queries.toxicity_scores,
    queries.katz_scores,
    queries.reply_threads,
    queries.hamming_neighbors,
    queries.byte_bpe_round_trip,
    queries.packed_pieces,
    queries.exact_copy_groups,
    queries.periodic_runs,
    queries.phrase_collocations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("lapsewatch.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder with the tables, as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        create_session_builder().getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
