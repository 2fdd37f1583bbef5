"""Rule-based quality filtering backed by a metrics table, using only built-in Spark functions.

Scanning the text is the expensive step, so it happens once: the metrics table stores each document's
metrics and one failure bit per rule. A policy is a bitmask over those bits. Evaluating another
policy or running rule ablations then reads only the metrics table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    col,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from visitweave.llm.frames import WHITESPACE, select_id_and_text, text_or_empty
from visitweave.storage import save_new_table, materialize_to_parquet

REPEAT_NGRAM_SIZE = 8

# Common English insults, in lower case.
TOXIC_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()

# Failure condition for each rule. A rule's position is its bit index, so append new rules at the end.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_words": "100 * n_stutters > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "exclamations": "100 * n_exclamations > 25 * n_words",
    "broken_encoding": "100 * n_broken > word_chars",
    "insults": "n_insults > 1 AND 1000 * n_insults > 3 * n_words",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    if unknown := set(rules) - set(QUALITY_RULES):
        raise ValueError(f"Unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(QUALITY_RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules; a document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def keeps(self) -> Column:
        return mask_failure_bits(*self.rules) == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
HEURISTIC_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "repeated_lines",
        "repeated_words",
        "odd_word_length",
        "symbols",
        "few_letters",
        "shouting",
        "exclamations",
        "broken_encoding",
    ),
)
CURRENT_POLICY = QualityPolicy(3, (*HEURISTIC_POLICY.rules, "insults"))
POLICIES = (MINIMAL_POLICY, HEURISTIC_POLICY, CURRENT_POLICY)


def mask_failure_bits(*rules: str) -> Column:
    """Return `failure_bits` masked to the given rules."""
    return col("failure_bits").bitwiseAND(rule_mask(*rules))


def build_quality_metrics(
    docs: DataFrame, path: str | None = None, insults: Sequence[str] = TOXIC_WORDS
) -> DataFrame:
    """Compute each document's metrics once and save them with `doc_id` and `failure_bits`.

    The table is written to the new directory `path` if given, otherwise to the shared directory.
    Words are split on ASCII whitespace, and lengths are in code points. `insults` are matched as
    whole words, ignoring case; the default list is English, so extend it for other corpus languages.

    Null or empty text scores zero on every metric and fails as too short. Long text is not
    truncated. Rows are evaluated independently, so null and duplicate ids pass through. A value
    exactly at a rule's threshold passes. Empty input gives an empty table. Other columns are ignored.
    """
    metrics_df = _evaluate_quality_rules(
        select_id_and_text(docs), col("doc_id"), insults
    )
    return (
        save_new_table(metrics_df, path)
        if path
        else materialize_to_parquet(metrics_df, "quality-ledger")
    )


def build_documents_with_metrics(
    docs: DataFrame, path: str | None = None, insults: Sequence[str] = TOXIC_WORDS
) -> DataFrame:
    """Like `build_quality_metrics`, but store the full document as `row` instead of `doc_id`.

    This copies the corpus, but lets `select_passing_documents` apply any policy in a single scan,
    without a join or re-evaluating the rules. Ablations still read only the metric columns.
    """
    metrics_df = _evaluate_quality_rules(docs, struct("*").alias("row"), insults)
    return (
        save_new_table(metrics_df, path)
        if path
        else materialize_to_parquet(metrics_df, "quality-ledger")
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `policy_version` and a `kept` flag indicating whether each document passes the policy."""
    return metrics_df.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.keeps()}
    )


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = TOXIC_WORDS,
) -> DataFrame:
    """Return the rows that pass `policy`. Metrics are computed inline, so there is no shuffle."""
    return select_passing_documents(
        _evaluate_quality_rules(docs, struct("*").alias("row"), insults), policy
    )


def select_passing_documents(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the full documents from `build_documents_with_metrics` that pass `policy`."""
    return apply_policy(metrics_df, policy).where("kept").select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy from one aggregation over the failure bits.

    `n_failed` counts the documents that fail the rule. `n_decided` and `words_decided` count the
    documents, and their words, whose outcome depends on that rule alone: they would be kept if it
    were removed from the policy, or dropped if it were added.
    """
    failure_counts = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablation_cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            (mask_failure_bits(rule) != 0).alias("fails"),
            (mask_failure_bits(rule, *policy.rules) == rule_mask(rule)).alias(
                "decides"
            ),
        )
        for policy in policies
        for rule in QUALITY_RULES
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        failure_counts.select("docs", "words", inline(array(*ablation_cases)))
        .groupBy("policy_version", "rule", "in_policy")
        .agg(
            sum_if("docs", "fails").alias("n_failed"),
            sum_if("docs", "decides").alias("n_decided"),
            sum_if("words", "decides").alias("words_decided"),
        )
    )


def _evaluate_quality_rules(
    docs: DataFrame, passthrough_col: Column, insults: Sequence[str]
) -> DataFrame:
    """Return `passthrough_col`, the text metrics and `failure_bits` for each document.

    The metrics are emitted by a generator (`inline`), which prevents the optimizer from duplicating
    their expressions in every rule and filter that references them.
    """
    text = text_or_empty()
    words = array_remove(split(text, f"[{WHITESPACE}]+"), "")
    metrics = transform(
        array(words), lambda words: _compute_text_metrics(text, words, insults)
    )
    failure_bits = [
        expr(rule).cast("long") * (1 << bit)
        for bit, rule in enumerate(QUALITY_RULES.values())
    ]
    return docs.select(passthrough_col, inline(metrics)).withColumn(
        "failure_bits", sum(failure_bits)
    )


def _compute_text_metrics(
    text: Column, words: Column, insults: Sequence[str]
) -> Column:
    def count_chars_except(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[{char_class}]+", ""))

    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    word_chars = F.length(array_join(words, ""))
    same_as_next = zip_with(
        words, _drop_first(words, 1), lambda word, next_word: word == next_word
    )
    punctuation = lit(".,;:!?\"'()")
    blocklist = [insult.lower() for insult in insults]
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars_except(r"^#*$%\&|<>"),
        "n_lines": size(lines),
        "n_dup_lines": _let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _let(_hash_ngrams(words), _count_repeated_ngram_words),
        "n_stutters": count_if(same_as_next, lambda is_same: is_same),
        "n_letters": word_chars - count_chars_except(rf"\p{{L}}{WHITESPACE}\p{{M}}"),
        "n_capitals": count_chars_except(r"^\p{Lu}"),
        "n_exclamations": count_chars_except("^!"),
        "n_broken": count_chars_except(r"^\x00-\x08\x0E-\x1F\ufffd"),
        "n_insults": count_if(
            words, lambda word: lower(btrim(word, punctuation)).isin(blocklist)
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _hash_ngrams(words: Column) -> Column:
    """Compute a 64-bit hash of each n-gram of `REPEAT_NGRAM_SIZE` words by doubling the width."""

    def make_hash_combiner(step: int) -> Callable[[Column], Column]:
        return lambda values: zip_with(
            values, _drop_first(values, step), lambda a, b: xxhash64(a, b)
        )

    hashes, width = words, 1
    while width < REPEAT_NGRAM_SIZE:
        step = min(width, REPEAT_NGRAM_SIZE - width)
        hashes = _let(hashes, make_hash_combiner(step))
        width = width + step
    return F.slice(hashes, 1, greatest(size(words) - (REPEAT_NGRAM_SIZE - 1), lit(0)))


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped if there are no duplicates."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        duplicate_pairs = zip_with(
            sorted_ngrams,
            _drop_first(sorted_ngrams, 1),
            lambda left, right: when(
                left.hash == right.hash, array(left.start, right.start)
            ),
        )
        return sort_array(flatten(array_compact(duplicate_pairs)))

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = zip_with(
            starts,
            _drop_first(starts, 1),
            lambda start, next_start: least(next_start - start, lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(covered_lengths, lit(0), lambda acc, length: acc + length)

    indexed_ngrams = transform(
        windows, lambda key, index: struct(key.alias("hash"), index.alias("start"))
    )
    n_covered = _let(
        _let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)
