import pytest

from conftest import assert_same, data_dir
from textsift.plans import corpus

CASES = [
    (corpus.run_parse_labelled_lines, corpus.PARSE_LABELLED_LINES_SQL),
    (corpus.run_quarantine_malformed_lines, corpus.QUARANTINE_MALFORMED_LINES_SQL),
    (corpus.run_preview_rows, corpus.PREVIEW_ROWS_SQL),
    (corpus.run_index_labels, corpus.INDEX_LABELS_SQL),
    (corpus.run_decode_labels, corpus.DECODE_LABELS_SQL),
    (corpus.run_split_train_test, corpus.SPLIT_TRAIN_TEST_SQL),
    (corpus.run_word_vocabulary, corpus.WORD_VOCABULARY_SQL),
    (corpus.run_majority_class_baseline, corpus.MAJORITY_CLASS_BASELINE_SQL),
    (corpus.run_accuracy_metric_row, corpus.ACCURACY_METRIC_ROW_SQL),
    (corpus.run_corpus_profile_by_label, corpus.CORPUS_PROFILE_BY_LABEL_SQL),
    (corpus.run_corpus_text_traits, corpus.CORPUS_TEXT_TRAITS_SQL),
    (corpus.run_repeated_corpus_lines, corpus.REPEATED_CORPUS_LINES_SQL),
    (corpus.run_conflicting_labels, corpus.CONFLICTING_LABELS_SQL),
    (corpus.run_message_length_histogram, corpus.MESSAGE_LENGTH_HISTOGRAM_SQL),
    (corpus.run_spam_share_by_file, corpus.SPAM_SHARE_BY_FILE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_corpus_reports_match_sql(spark, run, sql, folder):
    d = data_dir(folder)
    assert_same(run(spark, d), sql, d)
