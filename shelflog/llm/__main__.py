"""CLI entry point for the corpus jobs: ``python -m shelflog.llm JOB SOURCE [options]``."""

from shelflog.cli import main
from shelflog.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.line_dedup,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.license_scan,
    jobs.pseudo_likelihoods,
    jobs.source_mix,
    jobs.stratified_shards,
    jobs.sampled_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
