"""Heuristic quality rules, run as a short-circuiting cascade: a rejected text skips the remaining rules.

The rule order is chosen by profiling a sample. It affects the cost of the cascade and which rule a rejection is
attributed to, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.structs import evaluate_fields_once
from closemark.llm.corpus import unwrap_documents
from closemark.llm.text_measures import MEASURES, Measured, get_required_measures
from closemark.llm.texts import map_texts, iter_text_chunks

# Each rule parameter is named after a measure, or ``text``, and is passed as an array. Rules return a rejection mask.
Rules = Mapping[str, Callable[..., np.ndarray]]

DEFAULT_RULES: Rules = {
    "too_short": lambda n_words: n_words < 50,
    "repeated_phrases": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 50 * n_words,
    "repeated_lines": lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines,
    "many_symbols": lambda n_symbols, n_words: 100 * n_symbols > 10 * n_words,
    "odd_word_length": lambda word_chars, n_words: (word_chars < 3 * n_words)
    | (word_chars > 10 * n_words),
    "few_letter_words": lambda n_letter_words, n_words: 100 * n_letter_words
    < 80 * n_words,
    "shouting": lambda n_capitals, word_chars: 100 * n_capitals > 50 * word_chars,
}
SAMPLE_ROWS = 2_000


def apply_quality_rules(
    docs: DataFrame, cascade: Rules, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first rule in ``cascade`` to reject the text), without a shuffle.

    The measures named in ``report`` are also added; only these are computed for every text. New columns replace any
    of the same name. Texts are evaluated in full regardless of length, and null is treated as empty. The result
    depends only on ``text``, so duplicate rows get the same result. Empty input produces empty output.
    """

    def evaluate_rules(texts: pa.Array) -> pa.StructArray:
        measures = Measured(text=texts)
        counts = [measures[name] for name in report]
        rejected_by = np.full(len(texts), None)
        remaining_idx = np.arange(len(texts))
        for name, rule in cascade.items():
            if (
                len(remaining_idx)
                and (rejected := np.asarray(measures.apply(rule), bool)).any()
            ):
                rejected_by[remaining_idx[rejected]] = name
                remaining_idx, measures = remaining_idx[~rejected], measures.only(
                    np.flatnonzero(~rejected)
                )
        return pa.StructArray.from_arrays(
            [*counts, pa.array(rejected_by, pa.string())], [*report, "rejected_by"]
        )

    schema = ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
    evaluated = docs.select(
        F.struct("*").alias("row"),
        evaluate_fields_once(map_texts(evaluate_rules, schema, F.col("text"))),
    )
    new_columns = {name: F.col(name) for name in (*report, "rejected_by")}
    return unwrap_documents(
        evaluated, **new_columns, kept=new_columns["rejected_by"].isNull()
    )


def order_rules(
    docs: DataFrame, rules: Rules = DEFAULT_RULES, sample_rows: int = SAMPLE_ROWS
) -> Rules:
    """Order the rules by their cost and selectivity on a random sample of about ``sample_rows`` documents.

    Tasks return only timings and rejection counts for each combination of rules. If the input is empty, the order
    is unchanged.
    """
    sample = docs.select(F.col("text").cast("string")).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _profile_rules(batch["text"][rows], rules)
                for rows in iter_text_chunks(batch["text"])
            )

    profiles = sample.mapInArrow(
        profile_partition, "kind string, names array<string>, amount double"
    )
    stats = profiles.groupBy("kind", "names").sum().collect()
    timings = {
        (kind, names[0]): amount for kind, names, amount in stats if kind != "rejected"
    }
    rejections = {
        frozenset(names): amount for kind, names, amount in stats if kind == "rejected"
    }
    return order_by_cost_and_selectivity(rules, timings, rejections)


def order_by_cost_and_selectivity(
    rules: Rules,
    timings: Mapping[tuple[str, str], float],
    rejections: Mapping[frozenset[str], float],
) -> Rules:
    """Order the rules greedily by how many remaining texts each rejects per second of marginal cost.

    ``timings`` holds the seconds spent on each ``("rule", name)`` and ``("measure", name)``; a measure's cost is
    charged to the first rule that needs it. ``rejections`` counts the texts by the set of rules that reject them.
    """
    cascade, computed_measures = {}, set()

    def rejections_per_second(name: str) -> tuple[float, float]:
        steps = [
            ("rule", name),
            *(
                ("measure", measure)
                for measure in get_required_measures(rules[name]) - computed_measures
            ),
        ]
        cost = sum(timings.get(step, 0.0) for step in steps)
        n_rejected = sum(
            count
            for names, count in rejections.items()
            if name in names and names.isdisjoint(cascade)
        )
        return n_rejected / max(cost, 1e-9), -cost

    while candidates := [name for name in rules if name not in cascade]:
        best = max(candidates, key=rejections_per_second)
        cascade[best] = rules[best]
        computed_measures |= get_required_measures(rules[best])
    return cascade


def _profile_rules(texts: pa.Array, rules: Rules) -> pa.RecordBatch:
    measures, stats = Measured(text=texts), []

    def run_timed(kind: str, name: str, func: Callable) -> np.ndarray | pa.Array:
        start_time = time.thread_time()
        result = measures.apply(func)
        stats.append((kind, [name], time.thread_time() - start_time))
        return result

    for name, measure in MEASURES.items():
        if any(name in get_required_measures(rule) for rule in rules.values()):
            measures[name] = run_timed("measure", name, measure)
    rejection_masks = [
        np.asarray(run_timed("rule", name, rule), bool).tolist()
        for name, rule in rules.items()
    ]
    for flags, count in Counter(zip(*rejection_masks)).items():
        stats.append(
            (
                "rejected",
                [name for name, flag in zip(rules, flags) if flag],
                float(count),
            )
        )
    stats_type = pa.struct(
        {"kind": pa.string(), "names": pa.list_(pa.string()), "amount": pa.float64()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(stats, stats_type))
