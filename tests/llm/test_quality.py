"""Quality measures, rules and their order. The junk texts are made up for the tests."""

from collections import Counter

from tallytree.llm import queries
from tallytree.llm.quality import (
    RULES,
    Document,
    RuleProfile,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpora import create_corpus_df, generate_text

HIGH_QUALITY_TEXT = generate_text(1, 100)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
    "repeated_lines": HIGH_QUALITY_TEXT + "\nmenu" * 5,
    "symbols": HIGH_QUALITY_TEXT.replace(" ", "# "),
    "few_letters": " ".join(str(1000 + 7 * number) for number in range(100)),
    "shouting": HIGH_QUALITY_TEXT.upper(),
    "word_length": " ".join(word * 8 for word in HIGH_QUALITY_TEXT.split()),
    "broken_encoding": HIGH_QUALITY_TEXT.replace("é", "\ufffd"),
}


def test_document_metrics_match_manual_counts():
    doc = Document("a b c d\n \na b c d\n \né x #|\ta b c".encode())
    assert (doc.n_words, doc.word_chars, doc.n_symbols) == (13, 16, 2)
    assert (doc.n_dup_lines, doc.n_repeat_words) == (1, 11)


def test_each_rule_rejects_only_its_target_defect():
    for expected_rule, text in {**LOW_QUALITY_TEXTS, None: HIGH_QUALITY_TEXT}.items():
        failed_rules = [
            name for name, rejects in RULES.items() if rejects(Document(text.encode()))
        ]
        assert failed_rules == [expected_rule] * bool(expected_rule)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    outcomes = {
        frozenset(["cheap", "twin"]): 50,
        frozenset(["dear"]): 40,
        frozenset(): 10,
    }
    profile = RuleProfile({"dear": 10.0, "twin": 1.5, "cheap": 1.0}, outcomes)
    assert profile.cascade() == ["cheap", "dear", "twin"]


def test_cascade_short_circuits_on_cheaper_rule(spark):
    rules = {"dear": lambda doc: sum(range(500_000)) > 0, "cheap": lambda doc: True}
    evaluated_df = evaluate_quality(
        create_corpus_df(spark, [(doc_id, HIGH_QUALITY_TEXT) for doc_id in range(20)]),
        rules,
    )
    assert {row.rejected_by for row in evaluated_df.collect()} == {"cheap"}


def test_filter_keeps_high_quality_rows_unchanged(spark):
    valid_rows = [
        (1, HIGH_QUALITY_TEXT, "own"),
        (1, HIGH_QUALITY_TEXT, "own"),
        (None, generate_text(2, 50_000), None),
    ]
    invalid_rows = [
        (2, text, "own") for text in [None, "", *LOW_QUALITY_TEXTS.values()]
    ]
    filtered_df = filter_by_quality(
        create_corpus_df(spark, valid_rows + invalid_rows, ", kept string")
    )
    assert Counter(filtered_df.collect()) == Counter(
        create_corpus_df(spark, valid_rows, ", kept string").collect()
    )
    assert filter_by_quality(create_corpus_df(spark, [])).count() == 0


def test_quality_report_agrees_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = queries.quality_report(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
