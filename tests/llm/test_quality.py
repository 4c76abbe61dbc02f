"""Tests for text statistics against Python and SQL, and for learned rules on held-out data."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from kith.llm import queries
from kith.llm.decision_list import Condition, DecisionList, learn_decision_list
from kith.llm.quality import fit_quality_rules, apply_quality_rules
from kith.runtime.session import create_small_dataframe
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "#* ", "\n", "\r\n", " \n", "\x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(200)))) for i in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "x " * 8),
        (201, "x " * 9),
        (202, "same line\n" * 30_000),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "counts", "kept", "n_words"
    )
    expected = [
        (
            doc_id,
            *counts,
            counts[0] >= 20 and 100 * counts[-1] <= 30 * counts[0],
            "mine",
        )
        for doc_id, text, *_ in rows
        for counts in [compute_reference_counts(text or "")]
    ]
    assert_rows(
        apply_quality_rules(docs, DecisionList()).select(
            "doc_id", *COUNT_COLUMNS, "kept", "counts"
        ),
        expected,
    )


def test_recovers_ground_truth_rules_despite_label_noise():
    def generate_dataset(seed):
        values = np.random.default_rng(seed).random((4, 4000))
        a, b, c, _ = values
        return dict(zip("abcd", values, strict=True)), (a > 0.8) | (
            (b <= 0.3) & (c > 0.6)
        )

    train_features, train_labels = generate_dataset(0)
    model = learn_decision_list(
        train_features, train_labels ^ (np.random.default_rng(2).random(4000) < 0.03)
    )
    test_features, test_labels = generate_dataset(1)
    predictions = np.any(
        [
            np.all([c.holds(test_features) for c in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert np.mean(predictions == test_labels) > 0.98
    assert sum(map(len, model.rules)) <= 8


def test_reports_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    rules = DecisionList(
        ((mostly_uppercase, Condition("words", False, 40)), (mostly_uppercase,))
    )
    texts = [
        generate_text(0, 30).upper(),
        generate_text(1, 50).upper(),
        generate_text(2, 50),
    ]
    assert_rows(
        apply_quality_rules(make_documents_df(spark, enumerate(texts)), rules).select(
            "doc_id", "kept", "rule"
        ),
        [
            (0, False, "capital_share > 0.5 and words <= 40"),
            (1, False, "capital_share > 0.5"),
            (2, True, None),
        ],
    )
    assert str(rules).splitlines()[1:] == [
        "reject if capital_share > 0.5",
        "otherwise keep",
    ]


def test_learns_no_rules_from_empty_or_single_class_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    for rows in ([], [(9001, 0), (9002, 0), (9003, 0), (9004, None), (None, 1)]):
        labels = create_small_dataframe(spark, rows, "doc_id bigint, quality int")
        assert fit_quality_rules(docs, labels) == DecisionList()
    assert (
        apply_quality_rules(make_documents_df(spark, []), DecisionList()).count() == 0
    )


def test_sample_corpus_counts_and_holdout_accuracy(spark, larger_social_dir):
    verdicts_df = queries.quality_verdicts(spark, larger_social_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "rule"), queries.TEXT_COUNTS_SQL, larger_social_dir
    )
    assert not re.search("Python|Exchange", get_executed_plan(verdicts_df))

    predictions = dict(collect_rows(verdicts_df.select("doc_id", "kept")))
    labels = read_table_rows(larger_social_dir, "labels", ["doc_id", "quality"])
    is_correct = [
        predictions[i] == label
        for i, label in labels
        if zlib.crc32(str(i).encode()) % 5 == 0
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
