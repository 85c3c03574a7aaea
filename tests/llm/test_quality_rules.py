import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closemark.llm import queries
from closemark.llm.quality_rules import (
    DEFAULT_RULES,
    order_by_cost_and_selectivity,
    apply_quality_rules,
    order_rules,
)
from closemark.llm.text_measures import Measured
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_prose(0, 200)

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
JUNK = {
    "too_short": generate_prose(1, 49),
    "repeated_phrases": " ".join(split_words(generate_prose(2, 30)) * 2),
    "repeated_lines": CLEAN_TEXT
    + "".join(f"\nmenu\nitem{n}\nmenu\nlink{n}\nhome" for n in range(25)),
    "many_symbols": CLEAN_TEXT.replace("a", "a#"),
    "odd_word_length": CLEAN_TEXT.replace(" ", "ologically "),
    "few_letter_words": CLEAN_TEXT + " " + " ".join(map(str, range(1_000, 1_080))),
    "shouting": CLEAN_TEXT.upper(),
}


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("a é#\n\r "), min_size=1))
def test_text_metrics_match_reference_counts(texts):
    metrics = Measured(text=pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(counted_plainly, texts)
    )


def test_rules_keep_only_high_quality_sample_documents(
    spark, data_dir, documents, quality_labels
):
    result = queries.rule_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["doc_id", *COUNT_COLUMNS]),
        [(doc_id, *counted_plainly(text)) for doc_id, text in documents],
    )
    for row in result.to_pylist():
        if row["base_failed"] or row["doc_id"] in quality_labels:
            assert row["kept"] == (
                not row["base_failed"] and quality_labels[row["doc_id"]] == 1
            )


def test_each_rule_rejects_its_example_in_either_order_with_clashing_columns(spark):
    expected = [(text, name, False) for name, text in JUNK.items()] + [
        (CLEAN_TEXT, None, True)
    ] * 2
    docs = with_clashing_columns(
        frame(spark, [(None, text) for text, _, _ in expected])
    )
    for rules in (DEFAULT_RULES, dict(reversed(DEFAULT_RULES.items()))):
        assert_same_rows(
            apply_quality_rules(docs, rules).select("text", "rejected_by", "kept"),
            expected,
        )


def test_rules_reject_edge_case_texts_and_evaluate_long_texts_in_full(spark):
    long_text = generate_prose(3, 100_000)
    docs = frame(
        spark, list(enumerate([long_text, long_text + "#" * 10_001, *EDGE_CASE_TEXTS]))
    )
    assert collect_rows(
        apply_quality_rules(docs, order_rules(docs)).filter("kept").select("doc_id")
    ) == [(0,)]


def test_rules_short_circuit_after_first_rejection(spark):
    def assert_no_short_texts(n_words):
        assert (n_words >= 50).all()
        return np.zeros(len(n_words), bool)

    rules = {"too_short": DEFAULT_RULES["too_short"], "later": assert_no_short_texts}
    result = apply_quality_rules(
        frame(spark, [(1, "short"), (2, CLEAN_TEXT)]).coalesce(1), rules
    )
    assert collect_rows(result.select("kept")) == [(False,), (True,)]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = {
        name: DEFAULT_RULES[name]
        for name in ("repeated_phrases", "shouting", "many_symbols", "too_short")
    }
    costs = {
        "words": 5,
        "n_repeat_words": 20,
        "n_symbols": 1,
        "n_capitals": 1,
        "word_chars": 1,
    }
    rejections = {
        ("too_short", "shouting"): 60,
        ("too_short",): 40,
        ("many_symbols",): 5,
        ("repeated_phrases",): 80,
    }
    timings = {("measure", name): cost for name, cost in costs.items()}
    order = order_by_cost_and_selectivity(
        rules, timings, {frozenset(names): count for names, count in rejections.items()}
    )
    assert list(order) == ["too_short", "many_symbols", "repeated_phrases", "shouting"]


def test_rule_order_adapts_to_corpus(spark):
    docs = frame(
        spark, [(n, JUNK["shouting"] if n % 2 else CLEAN_TEXT) for n in range(40)]
    )
    assert next(iter(order_rules(docs, sample_rows=20))) == "shouting"


def test_empty_input(spark):
    docs = frame(spark, [])
    assert list(order_rules(docs)) == list(DEFAULT_RULES)
    assert apply_quality_rules(docs, DEFAULT_RULES, COUNT_COLUMNS).collect() == []
