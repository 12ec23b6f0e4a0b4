"""Command-line interface for corpus jobs: ``python -m clicktide.llm <job> --tables <folder>``."""

import argparse
from collections.abc import Sequence

from clicktide.cli import add_batch_jobs, run_job
from clicktide.llm import jobs

JOBS = (
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.without_repeated_passages,
    jobs.document_fingerprints,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.pseudonymized_documents,
    jobs.sentence_piece_ids,
    jobs.packed_pieces,
    jobs.packed_sequences,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "clicktide.llm", description="Preparing a training corpus."
    )
    add_batch_jobs(parser, JOBS)
    run_job(parser.parse_args(argv))


if __name__ == "__main__":
    main()
