"""The reference SQL of every query that has one, by query name."""

from wordbond.plans.books import BOOKS_TO_NGRAM_SHARDS_SQL
from wordbond.plans.analysis import (
    COLLOCATION_TRAJECTORIES_SQL,
    DECADE_SUMMARY_SQL,
    EMERGING_COLLOCATIONS_SQL,
    JUDGED_PAIR_EVALUATION_SQL,
    LATE_ARRIVAL_IMPACT_SQL,
    ONCE_PER_RECORD_COLLOCATIONS_SQL,
    THRESHOLD_SWEEP_SQL,
)
from wordbond.plans.phrases import GAPPED_COLLOCATIONS_SQL, PHRASE_COLLOCATIONS_SQL
from wordbond.plans.runs import (
    COLLOCATION_RUN_QUARANTINE_SQL,
    COLLOCATION_RUN_SQL,
    HAND_OVER_STAGE_FILES_SQL,
    INITIAL_COUNT_JOB_SQL,
    VALIDATE_RUN_REQUESTS_SQL,
)
from wordbond.plans.scoring import (
    COLLOCATIONS_BOTH_CORPORA_SQL,
    CORPUS_PMI_COLLOCATIONS_SQL,
    DECADE_PMI_SUMS_SQL,
    DECADE_TOTALS_SQL,
    NPMI_COLLOCATIONS_SQL,
    NPMI_SCORES_SQL,
    PAIR_MARGINALS_SQL,
    PMI_SCORES_SQL,
    RELATIVE_PMI_SCORES_SQL,
    SORTED_COLLOCATIONS_SQL,
    THRESHOLD_COLLOCATIONS_SQL,
    TOP_COLLOCATIONS_PER_DECADE_SQL,
    WORD_ASSOCIATES_SQL,
    WORD_INDEX_SQL,
)

ORACLES = {
    "pair_marginals": PAIR_MARGINALS_SQL,
    "decade_totals": DECADE_TOTALS_SQL,
    "pmi_scores": PMI_SCORES_SQL,
    "decade_pmi_sums": DECADE_PMI_SUMS_SQL,
    "relative_pmi_scores": RELATIVE_PMI_SCORES_SQL,
    "sorted_collocations": SORTED_COLLOCATIONS_SQL,
    "validate_run_requests": VALIDATE_RUN_REQUESTS_SQL,
    "npmi_scores": NPMI_SCORES_SQL,
    "threshold_collocations": THRESHOLD_COLLOCATIONS_SQL,
    "corpus_pmi_collocations": CORPUS_PMI_COLLOCATIONS_SQL,
    "top_collocations_per_decade": TOP_COLLOCATIONS_PER_DECADE_SQL,
    "npmi_collocations": NPMI_COLLOCATIONS_SQL,
    "word_associates": WORD_ASSOCIATES_SQL,
    "collocation_run": COLLOCATION_RUN_SQL,
    "initial_count_job": INITIAL_COUNT_JOB_SQL,
    "collocation_trajectories": COLLOCATION_TRAJECTORIES_SQL,
    "emerging_collocations": EMERGING_COLLOCATIONS_SQL,
    "decade_summary": DECADE_SUMMARY_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "once_per_record_collocations": ONCE_PER_RECORD_COLLOCATIONS_SQL,
    "collocations_both_corpora": COLLOCATIONS_BOTH_CORPORA_SQL,
    "word_index": WORD_INDEX_SQL,
    "judged_pair_evaluation": JUDGED_PAIR_EVALUATION_SQL,
    "late_arrival_impact": LATE_ARRIVAL_IMPACT_SQL,
    "collocation_run_quarantine": COLLOCATION_RUN_QUARANTINE_SQL,
    "hand_over_stage_files": HAND_OVER_STAGE_FILES_SQL,
    "books_to_ngram_shards": BOOKS_TO_NGRAM_SHARDS_SQL,
    "gapped_collocations": GAPPED_COLLOCATIONS_SQL,
    "phrase_collocations": PHRASE_COLLOCATIONS_SQL,
}
