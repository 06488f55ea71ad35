"""``python -m farewell.llm JOB --data-dir ...`` runs one of the corpus jobs."""

from farewell.cli import main
from farewell.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.file_licenses,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.word_piece_counts,
    jobs.bpe_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
