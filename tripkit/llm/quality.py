"""Document-level and host-level quality filtering, using only built-in Spark functions.

Document rules catch only the worst pages of a low-quality site, so failures are also aggregated per host, and a
host is rejected entirely if most of its documents fail. Raw rates would reject a small host over a single bad page,
so each rate is shrunk towards the corpus-wide rate using a beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.arrays import let, split_on_whitespace
from tripkit.llm.tables import join_with_frequencies, disable_broadcast, stored
from tripkit.llm.texts import WORD_PATTERN

SYMBOL = "[#*$%&|<>]"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def url_host(url: Column) -> Column:
    """Return the lowercase host of ``url`` without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row of ``docs(doc_id, text)`` and apply the document and ``host`` rules.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one), ``n_repeat_words`` (words in n-grams that occur more than once),
    ``base_failed`` (too short or too repetitive), ``kept`` (passed all rules and the host is not rejected),
    ``failed`` (failed any rule), ``host_rate`` (the smoothed failure rate) and ``host_rejected``.

    Null or empty texts have no words and fail. Long texts are not truncated. Rows with a null or empty host skip
    the host check. Duplicate rows and rows with a null id are each counted and each produce an output row.
    Thresholds are inclusive. Other columns are ignored, and empty input returns an empty result.
    """
    return _judged(docs, F.col("doc_id"), host, rules).withColumnRenamed(
        "identity", "doc_id"
    )


def filter_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that :func:`evaluate_document_quality` marks as ``kept``."""
    # The content hash distinguishes rows with duplicate or null ids.
    row_key = F.struct("doc_id", F.xxhash64("text", host).alias("content"))
    rejected = stored(
        _judged(docs, row_key, host, rules).filter("NOT kept").select("identity"),
        "quality-rejected",
    )
    rows = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    return rows.join(disable_broadcast(rejected), "identity", "anti").select("row.*")


def evaluate_host_quality(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host_rate`` and ``host_rejected`` to ``counts(host, frequency, failures)``. ``''`` marks a missing host."""
    has_host = F.col("host") != ""
    mean, strength = fit_beta_prior(counts.filter(has_host))
    rate = F.when(
        has_host,
        (F.col("failures") + mean * strength) / (F.col("frequency") + strength),
    )
    return counts.withColumns(
        {
            "host_rate": rate,
            "host_rejected": has_host & (rate > rules.max_host_failure_rate),
        }
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean host failure rate and the prior strength (in documents) by the method of moments.

    The more overdispersed the rates are, the weaker the prior (Kleinman, JASA 1973).
    """
    n = F.col("frequency").cast("double")
    failures = F.col("failures").cast("double")
    sums = counts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    )
    num_hosts, num_docs, num_failed, squared_sizes, squared_rates = sums.first()
    if not num_hosts:
        return 0.0, STRONGEST_PRIOR
    mean = num_failed / num_docs
    excess_variance = (
        squared_rates - num_failed * mean - mean * (1 - mean) * (num_hosts - 1)
    )
    max_excess_variance = (
        mean * (1 - mean) * (num_docs - squared_sizes / num_docs - (num_hosts - 1))
    )
    if excess_variance <= 0 or max_excess_variance <= 0:
        return mean, STRONGEST_PRIOR
    return mean, min(
        max(max_excess_variance / excess_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR
    )


def _judged(
    docs: DataFrame, row_key: Column, host: Column | str, rules: QualityRules
) -> DataFrame:
    metric_cols = F.inline(
        F.array(
            _compute_text_metrics(F.coalesce("text", F.lit("")), rules.repeat_window)
        )
    )
    host = F.coalesce(host, F.lit("")).alias("host")
    metrics_df = stored(
        docs.select(row_key.alias("identity"), host, metric_cols), "quality-measures"
    )

    num_words = F.col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    too_many_symbols = (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * num_words
    )
    too_many_dup_lines = 100 * F.col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * F.col("n_lines")
    flagged_df = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )

    counts = flagged_df.groupBy("host").agg(
        F.count("*").alias("frequency"), F.count_if("failed").alias("failures")
    )
    host_quality = evaluate_host_quality(stored(counts, "quality-hosts"), rules)
    return join_with_frequencies(
        flagged_df, host_quality, "host", F.col("identity")
    ).selectExpr(
        "identity",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT (failed OR host_rejected) AS kept",
        "failed",
        "host_rate",
        "host_rejected",
    )


def _compute_text_metrics(text: Column, window: int) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > window, _count_repeated_words(words, window)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the ``words`` covered by a duplicate n-gram of length ``window``.

    A hash check rules out most texts; the rest are verified by comparing the n-grams themselves.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.content == F.get(sorted_ngrams, i - 1).content) | (
                ngram.content == F.get(sorted_ngrams, i + 1).content
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_ngrams, is_duplicate), lambda ngram: ngram.start
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def build_ngram(digest: Column, i: Column) -> Column:
        ngram_text = F.concat_ws(" ", *(words[i + offset] for offset in range(window)))
        return F.struct(
            digest.alias("digest"), ngram_text.alias("content"), i.alias("start")
        )

    def count_from_hashes(hashes: Column) -> Column:
        exact_count = let(
            let(F.sort_array(F.transform(hashes, build_ngram)), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    return let(_window_hashes(words, window), count_from_hashes)


def _window_hashes(words: Column, window: int) -> Column:
    """Hash each n-gram of length ``window`` by combining the hashes of its two halves.

    Slicing the array once per n-gram would take quadratic time.
    """
    if window == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = window // 2

    def combine_halves(half_hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, F.size(half_hashes) - step)
            for start in (1, 1 + step)
        )
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: F.shiftleft(left, step).bitwiseXOR(right),
        )

    return let(_window_hashes(words, window - step), combine_halves)
