"""The command line of the corpus operators: ``python -m tallymill.llm JOB --input-dir ... [--output-dir ...]``."""

from tallymill import cli
from tallymill.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.quality_verdicts,
        jobs.near_duplicate_groups,
        jobs.benchmark_contamination,
        jobs.secret_spans,
        jobs.personal_data_spans,
        jobs.language_model_scores,
        jobs.byte_bpe_round_trip,
        jobs.export_token_ids,
        jobs.archive_pages,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS, program="tallymill.llm")
