"""Command-line entry point for the text jobs: ``python -m touchline.llm JOB DATA_DIR``."""

from touchline.cli import main
from touchline.llm import jobs

COMMANDS = (
    jobs.extract_main_texts,
    jobs.identify_corpus_languages,
    jobs.apply_quality_rules,
    jobs.score_quality,
    jobs.group_near_duplicates,
    jobs.find_contamination,
    jobs.pseudonymise_documents,
    jobs.redact_documents,
    jobs.mix_documents,
    jobs.format_conversations,
    jobs.pack_documents,
    jobs.list_packed_pieces,
    jobs.compress_embeddings,
    jobs.mine_hard_negatives,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in COMMANDS})
