"""Queries that SQL can state are compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from textlens.plans import corpus, logs, scoring
from tests.oracle import assert_same_rows

CASES = [
    (corpus.label_counts, corpus.LABEL_COUNTS_SQL),
    (corpus.agreement_counts, corpus.AGREEMENT_COUNTS_SQL),
    (corpus.text_lengths, corpus.TEXT_LENGTHS_SQL),
    (corpus.corpus_profile, corpus.CORPUS_PROFILE_SQL),
    (corpus.encode_labels, corpus.ENCODE_LABELS_SQL),
    (corpus.validate_tweets, corpus.VALIDATE_TWEETS_SQL),
    (corpus.missing_counts, corpus.MISSING_COUNTS_SQL),
    (corpus.duplicate_groups, corpus.DUPLICATE_GROUPS_SQL),
    (corpus.duplicate_count, corpus.DUPLICATE_COUNT_SQL),
    (corpus.table_profile, corpus.TABLE_PROFILE_SQL),
    (corpus.conflicting_labels, corpus.CONFLICTING_LABELS_SQL),
    (corpus.label_agreement_crosstab, corpus.LABEL_AGREEMENT_CROSSTAB_SQL),
    (corpus.length_stats_by_label, corpus.LENGTH_STATS_BY_LABEL_SQL),
    (corpus.corpus_concat, corpus.CORPUS_CONCAT_SQL),
    (corpus.corpus_parts, corpus.CORPUS_PARTS_SQL),
    (corpus.agreement_histogram, corpus.AGREEMENT_HISTOGRAM_SQL),
    (corpus.consolidate_labels, corpus.CONSOLIDATE_LABELS_SQL),
    (scoring.evaluate_predictions, scoring.EVALUATE_PREDICTIONS_SQL),
    (scoring.confusion_counts, scoring.CONFUSION_COUNTS_SQL),
    (scoring.logit_probabilities, scoring.LOGIT_PROBABILITIES_SQL),
    (logs.select_best_checkpoint, logs.SELECT_BEST_CHECKPOINT_SQL),
    (scoring.model_agreement, scoring.MODEL_AGREEMENT_SQL),
    (scoring.request_lateness, scoring.REQUEST_LATENESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_small_tables(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
