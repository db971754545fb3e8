"""Document quality rules evaluated as a short-circuit cascade in pure Spark SQL.

Rules are profiled on a sample to measure their cost and which documents they reject. They are then compiled into one
CASE expression, ordered by rejections per unit cost, so evaluation stops at the first rule that rejects a document.
The order affects runtime and which failed rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, get, lit

from barloom.llm.corpus import WORDS, let

REPEAT_WINDOW = 8
_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"
_LINES = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"


def _repeated_word_count_sql(ngram_size: int) -> str:
    """Build SQL that counts the words covered by n-grams occurring more than once in the text."""
    ngrams = f"transform(sequence(1, size(words) - {ngram_size - 1}), i -> concat_ws(' ', slice(words, i, {ngram_size})))"
    sorted_ngrams = "sort_array(transform(windows, (passage, i) -> named_struct('passage', passage, 'start', i)))"
    is_duplicate = "w.passage <=> get(ranked, i - 1).passage OR w.passage <=> get(ranked, i + 1).passage"
    duplicate_starts = let(
        "ranked",
        sorted_ngrams,
        f"sort_array(filter(ranked, (w, i) -> {is_duplicate}).start)",
    )
    newly_covered = f"transform(starts, (start, i) -> least({ngram_size}, start - get(starts, i - 1)))"
    covered_count = let(
        "starts",
        duplicate_starts,
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
    )
    count_expr = let(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
    )
    return f"if(size(words) <= {ngram_size}, 0, {count_expr})"


# Metrics available to rules, as SQL expressions over ``text`` and ``words``.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": f"size({_LINES})",
    "n_dup_lines": let("lines", _LINES, "size(lines) - size(array_distinct(lines))"),
    "n_repeat_words": _repeated_word_count_sql(REPEAT_WINDOW),
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_letterless_words": r"regexp_count(text, r'(?:^|\s)[^\s\p{L}]++(?!\S)')",
    "n_cut_off_lines": r"regexp_count(text, r'(?m)(?:\.\.\.|…)[ \t]*+$')",
}


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that rejects a document when true. A null result does not reject.

    The predicate can reference ``text``, ``words``, and any key of ``METRICS`` in braces.
    """

    name: str
    rejects: str


TOO_SHORT = Rule("too_short", "{n_words} < 20")
REPETITIVE = Rule("repetitive", "100 * {n_repeat_words} > 30 * {n_words}")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length", "{word_chars} / greatest({n_words}, 1) NOT BETWEEN 2 AND 15"
    ),
    Rule("many_symbols", "100 * {n_symbols} > 20 * {n_words}"),
    Rule("repeated_lines", "100 * {n_dup_lines} > 50 * {n_lines}"),
    Rule("shouting", "100 * {n_capitals} > 40 * {word_chars}"),
    Rule("few_real_words", "100 * {n_letterless_words} > 40 * {n_words}"),
    Rule("cut_off_lines", "100 * {n_cut_off_lines} > 30 * greatest({n_lines}, 5)"),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds spent per rule and document counts per set of failed rules."""

    costs: dict[Rule, float]
    outcomes: dict[frozenset[Rule], int]

    def cascade(self) -> list[Rule]:
        """Order rules greedily by rejections per unit cost, counting only documents that pass the earlier rules."""
        remaining_rules = sorted(self.costs, key=self.costs.get)
        remaining_outcomes = self.outcomes
        ordered_rules = []
        while remaining_rules:
            rejection_counts = {
                rule: sum(
                    n for failed, n in remaining_outcomes.items() if rule in failed
                )
                for rule in remaining_rules
            }
            best_rule = max(
                remaining_rules,
                key=lambda rule: rejection_counts[rule] / max(self.costs[rule], 1),
            )
            remaining_rules.remove(best_rule)
            ordered_rules.append(best_rule)
            remaining_outcomes = {
                failed: n
                for failed, n in remaining_outcomes.items()
                if best_rule not in failed
            }
        return ordered_rules


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Apply rules to each document (doc_id, text), ordering them by profiling about ``sample_rows`` documents.

    Returns one row per input row: doc_id, the metrics named in ``report``, rejected_by (the first failed rule in
    the cascade, or null) and kept. Reported metrics are computed once for every row; other metrics are computed
    only when a rule that uses them is evaluated.

    Null text is treated as empty, so its metrics are 0. Texts are never truncated. Rows are evaluated
    independently, regardless of id. Extra columns are ignored, and empty input produces empty output.
    """
    cascade = profile_rules(docs, rules, report, sample_rows, seed).cascade()
    branches = " ".join(
        f"WHEN {_render_condition(rule, report)} THEN {step}"
        for step, rule in enumerate(cascade)
    )
    fields = "".join(f"known.{name} AS {name}, " for name in report)
    result_expr = _bind_metrics(
        report, f"struct({fields}CASE {branches} ELSE {len(cascade)} END AS step)"
    )
    # Emit the result through a generator so that downstream filters do not re-evaluate the expression.
    evaluated = _select_texts(docs).selectExpr(
        "doc_id", f"inline(array({result_expr}))"
    )
    rejected_by = get(lit([rule.name for rule in cascade]), col("step"))
    return evaluated.select(
        "doc_id",
        *report,
        rejected_by.alias("rejected_by"),
        expr(f"step = {len(cascade)} AS kept"),
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    seed: int = 0,
) -> RuleProfile:
    """Evaluate every rule on a random sample, timing each evaluation on the executor."""
    if not rules:
        raise ValueError("a cascade needs at least one rule")
    sample = _select_texts(docs).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed
    )
    timed_exprs = ", ".join(
        f"struct({_NANO_TIME_SQL} AS began, ({_render_condition(rule, report)}) IS TRUE AS failed, {_NANO_TIME_SQL} AS ended)"
        for rule in rules
    )
    trials = sample.selectExpr(
        f"{_bind_metrics(report, f'array({timed_exprs})')} AS trials"
    )
    elapsed_ns = array(
        *(
            expr(f"sum(trials[{i}].ended - trials[{i}].began)")
            for i in range(len(rules))
        )
    )
    outcomes = trials.groupBy(col("trials.failed").alias("failed")).agg(
        count("*").alias("n"), elapsed_ns.alias("spent")
    )
    rows = outcomes.collect()
    return RuleProfile(
        {rule: sum(row.spent[i] for row in rows) for i, rule in enumerate(rules)},
        {
            frozenset(rule for rule, failed in zip(rules, row.failed) if failed): row.n
            for row in rows
        },
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text")


def _bind_metrics(report: Sequence[str], body: str) -> str:
    """Wrap ``body`` in SQL that binds ``words`` and exposes the reported metrics as fields of ``known``."""
    metric_fields = ", ".join(f"bigint({METRICS[name]}) AS {name}" for name in report)
    return let("words", WORDS, let("known", f"struct({metric_fields})", body))


def _render_condition(rule: Rule, report: Sequence[str]) -> str:
    condition = rule.rejects
    for name, metric_expr in METRICS.items():
        condition = condition.replace(
            f"{{{name}}}",
            f"known.{name}" if name in report else f"bigint({metric_expr})",
        )
    return condition
