"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Every rule is first profiled on a sample to measure its runtime and rejections. The rules are then
ordered greedily by rejections per second, counting only documents that pass the earlier rules.
The order affects performance, not filtering: a document is kept if and only if it passes all rules.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.errors import InputError
from tallytree.llm import corpus

SAMPLE_SIZE = 2000
SYMBOLS = b"#*$%&|<>"
# ``Document`` metrics that can be requested as output columns.
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_AND_PUNCTUATION = bytes(
    byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha()
)


class Document:
    """UTF-8 text with lazily computed quality metrics."""

    def __init__(self, data: bytes):
        self.data = data

    def count_of(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @property
    def n_lines(self) -> int:
        """The number of non-blank lines."""
        return len(self.lines)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count_of(_WHITESPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that appear in ``SYMBOLS``."""
        return self.count_of(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a word trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.__getitem__, trigrams), np.int32, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    @cached_property
    def n_capital_words(self) -> int:
        """The number of all-uppercase words, considering ASCII letters only."""
        return sum(map(bytes.isupper, self.words))


Rule = Callable[[Document], bool]

# Each rule returns True to reject a document. All rules are language-agnostic.
RULES: dict[str, Rule] = {
    "too_short": lambda doc: doc.n_words < 50,
    "repeated_phrases": lambda doc: 2 * doc.n_repeat_words > doc.n_words,
    "repeated_lines": lambda doc: 2 * doc.n_dup_lines > doc.n_lines,
    "symbols": lambda doc: doc.n_symbols > 10 and 5 * doc.n_symbols > doc.n_words,
    "few_letters": lambda doc: 2 * doc.count_of(_DIGITS_AND_PUNCTUATION)
    > doc.word_chars,
    "shouting": lambda doc: 2 * doc.n_capital_words > doc.n_words,
    "word_length": lambda doc: not 2 * doc.n_words
    <= doc.word_chars
    <= 20 * doc.n_words,
    "broken_encoding": lambda doc: 100 * doc.data.count("\ufffd".encode())
    > len(doc.data),
}


class RuleProfile(NamedTuple):
    """Runtime per rule on a sample, and document counts per combination of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def cascade(self) -> list[str]:
        """Order the rules greedily by the number of remaining documents rejected per second."""
        order, remaining = [], dict(self.outcomes)

        def priority(rule: str) -> tuple[float, float]:
            n_rejected = sum(
                count for failed, count in remaining.items() if rule in failed
            )
            return n_rejected / max(self.seconds[rule], 1e-9), -self.seconds[rule]

        while pending_rules := [rule for rule in self.seconds if rule not in order]:
            order.append(max(pending_rules, key=priority))
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if order[-1] not in failed
            }
        return order


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> RuleProfile:
    """Profile each rule independently on a random sample of about ``sample_size`` documents."""
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    schema = pa.schema(
        {"failed": pa.list_(pa.string()), "seconds": pa.list_(pa.float64())}
    )
    profile_fn = partial(_profile_batch, dict(rules), schema)
    outcomes = (
        corpus.with_arrow_columns(
            sample, corpus.text_bytes(), lambda: profile_fn, schema
        )
        .groupBy("failed")
        .agg(
            F.count("*"),
            F.array(*[F.sum(F.col("seconds")[i]) for i in range(len(rules))]),
        )
        .collect()
    )
    return RuleProfile(
        {
            rule: sum(seconds[i] for _, _, seconds in outcomes)
            for i, rule in enumerate(rules)
        },
        {frozenset(failed): count for failed, count, _ in outcomes},
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and one column per metric in ``measures``, using the full text.

    ``rejected_by`` is the first failing rule in the cascade. Rule order depends on timings, so it
    can vary between runs for a document that fails several rules; ``kept`` is deterministic.

    Null text is treated as empty: its metrics are 0 and it is rejected as too short. Rows are
    evaluated independently, so ids, duplicate rows and other columns have no effect. Empty input
    returns an empty result.
    """
    if unknown_metrics := set(measures) - set(METRICS):
        raise InputError(
            f"there is no measure named {', '.join(sorted(unknown_metrics))}"
        )
    cascade = {
        name: rules[name] for name in profile_rules(docs, rules, sample_size).cascade()
    }
    schema = pa.schema(
        dict.fromkeys(measures, pa.int64()) | {"rejected_by": pa.string()}
    )
    evaluate_fn = partial(_run_cascade, cascade, measures, schema)
    evaluated = corpus.with_arrow_columns(
        docs, corpus.text_bytes(), lambda: evaluate_fn, schema
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        evaluate_quality(wrapped, rules, (), sample_size).where("kept").select("row.*")
    )


def _profile_batch(
    rules: dict[str, Rule], schema: pa.Schema, texts: pa.Array
) -> pa.RecordBatch:
    rows = []
    for text in texts.to_pylist():
        failed, seconds = [], []
        for name, rejects in rules.items():
            start_time = time.perf_counter()
            if rejects(Document(text)):
                failed.append(name)
            seconds.append(time.perf_counter() - start_time)
        rows.append({"failed": failed, "seconds": seconds})
    return pa.RecordBatch.from_pylist(rows, schema)


def _run_cascade(
    cascade: dict[str, Rule],
    measures: Sequence[str],
    schema: pa.Schema,
    texts: pa.Array,
) -> pa.RecordBatch:
    rows = []
    for doc in map(Document, texts.to_pylist()):
        failed_rule = next(
            (name for name, rejects in cascade.items() if rejects(doc)), None
        )
        rows.append(
            {name: getattr(doc, name) for name in measures}
            | {"rejected_by": failed_rule}
        )
    return pa.RecordBatch.from_pylist(rows, schema)
