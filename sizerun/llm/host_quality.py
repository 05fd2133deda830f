"""Quality filtering at the document and host level.

Rules only catch known kinds of low-quality text, but a host whose documents mostly fail them
rarely publishes anything good. Failures are therefore aggregated per host, each host's rate is
shrunk towards a beta prior fitted to all hosts, and the results are joined back to the documents.
The prior prevents a small host from being rejected for a few bad pages.

All logic uses native Spark expressions. Document metrics are computed map-side, and the
aggregation shuffles only one row per host per task.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.llm.text import WORD_PATTERN, let, text_or_empty, row_struct, extract_words
from sizerun.sources.workspace import materialize, release

_REPEAT_WINDOW = 3

# Bounds on the within-host correlation of documents, which keep the prior proper.
_MIN_CORRELATION, _MAX_CORRELATION = 1e-4, 0.2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality rules and host rejection."""

    min_words: int = 50
    max_repeated_words_pct: int = 50
    max_repeated_lines_pct: int = 50
    max_symbols_per_100_words: int = 20
    max_capitals_pct: int = 50
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.6
    # Margin by which a host must also exceed the global failure rate to be rejected.
    min_host_excess: float = 0.1

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure predicate over the document metrics."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeated_words_pct * n_words,
            "repeated_lines": (
                100 * F.col("n_dup_lines")
                > self.max_repeated_lines_pct * F.col("n_lines")
            ),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "capitals": 100 * F.col("n_capitals") > self.max_capitals_pct * n_chars,
            "long_words": n_chars > self.max_mean_word_length * n_words,
        }


DEFAULT_QUALITY_RULES = QualityRules()


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its mean and strength (pseudo-count)."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without a `www.` or `m.` prefix, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www\d*|m)\.", ""
    )


def evaluate_documents(
    docs: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Return `doc_id`, `host`, text metrics, `fails`, host results and `kept` for each document.

    `fails` is a struct with one flag per rule. A document is kept if it passes every rule and its
    host isn't rejected. Null or empty text scores 0 on all metrics and fails as too short. A
    document with a null host is evaluated on the document rules only. Duplicate rows each count
    towards their host.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), host, rules)


def filter_by_quality(
    docs: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all their columns."""
    return (
        _apply_quality_rules(docs, row_struct(), host, rules)
        .filter("kept")
        .select("row.*")
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Aggregate `fails` by `host` into per-rule counts, a smoothed rate and a rejection flag."""
    rule_counts = (F.count_if(f"fails.{rule}").alias(rule) for rule in rules.failures())
    host_counts = materialize(
        doc_metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(_fails_any_rule(rules)).alias("n_failed"),
            F.struct(*rule_counts).alias("n_by_rule"),
        )
    )
    prior = fit_prior(host_counts)
    rate = prior.shrink(F.col("n_failed"), F.col("n_docs"))
    threshold = max(rules.max_host_failure_rate, prior.mean + rules.min_host_excess)
    host_results = materialize(
        host_counts.withColumns(
            {"host_failure_rate": rate, "host_rejected": rate > threshold}
        )
    )
    release(host_counts)
    return host_results


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to `n_failed` out of `n_docs` using the method of moments."""
    size = F.col("n_docs").cast("double")
    failures = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 1 / _MIN_CORRELATION - 1)
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_failed * mean - variance * (n_hosts - 1)
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    correlation = overdispersion / max_overdispersion if max_overdispersion > 0 else 0.0
    return BetaPrior(
        mean, 1 / min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION) - 1
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the text metrics used by the quality rules.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by any trigram that occurs more than once, including its first occurrence.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, host: str | Column, rules: QualityRules
) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    failure_flags = F.struct(
        *(failed.alias(rule) for rule, failed in rules.failures().items())
    )
    doc_metrics = materialize(
        docs.select(passthrough, host.alias("host"), text_or_empty().alias("text"))
        .select("*", F.inline(F.array(compute_text_metrics(F.col("text")))))
        .drop("text")
        .withColumn("fails", failure_flags),
        compression="zstd",
    )
    host_results = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    # Both sides are materialized, so Spark broadcasts a small host table or else splits skewed hosts.
    return doc_metrics.join(host_results, "host", "left").select(
        *doc_metrics.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~host_rejected & ~_fails_any_rule(rules)).alias("kept"),
    )


def _fails_any_rule(rules: QualityRules) -> Column:
    return reduce(or_, (F.col(f"fails.{rule}") for rule in rules.failures()))


def _repeated_word_count(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_pair_positions(index: Column) -> Column:
            starts = (ngrams[index - 1]["start"], ngrams[index]["start"])
            return F.array(
                *(
                    start + offset
                    for start in starts
                    for offset in range(_REPEAT_WINDOW)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(ngrams) - 1),
            lambda i: ngrams[i]["words"] == ngrams[i - 1]["words"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_pair_positions))
            )
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    n_covered = let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
    return F.when(F.size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)
