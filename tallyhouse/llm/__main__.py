"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm JOB FOLDER``."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs

JOBS = (
    jobs.secret_report,
    jobs.shard_documents,
    jobs.near_duplicate_groups,
    jobs.formatted_conversations,
    jobs.token_count_report,
    jobs.contamination_report,
    jobs.toxicity_scores,
    jobs.embedding_groups,
    jobs.packed_pieces,
    jobs.token_records,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
