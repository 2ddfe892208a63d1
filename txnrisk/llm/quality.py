"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its other documents are rejected too. Raw failure
rates are noisy for small hosts, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

import itertools
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    struct,
    trim,
    var_pop,
    when,
)

from txnrisk.llm.corpus import unique_column_name, row_key, text_or_empty
from txnrisk.llm.workers import make_broadcast_udf
from txnrisk.operators.lookup import broadcast_if_small, join_lookup
from txnrisk.session import checkpoint

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each rule is a SQL predicate on the metric columns that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
EXTENDED_RULES = {
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
}
MAX_HOST_FAILURE_RATE = 0.5

_WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
# Spark's URL parser returns no host for URLs with a space, an unescaped % or a non-ASCII host.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*).*"
# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTHS = 2.0, 1000.0


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(itertools.islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _WINDOW_WORDS + sum(
        min(b - a, _WINDOW_WORDS) for a, b in itertools.pairwise(starts)
    )


def measure(text: str) -> tuple[int, ...]:
    """Compute the ``METRIC_COLUMNS`` values for a text, splitting words on ASCII whitespace.

    Returns the counts of words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by a repeated 5-gram.
    """
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    n_spaces = len(text_bytes) - sum(map(len, words))
    return (
        len(words),
        len(text) - n_spaces,
        len(text_bytes) - len(text_bytes.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def extract_host(origin: Column) -> Column:
    """Extract a URL's lowercase host without ``www.``. Non-URL values are treated as host names."""
    host = regexp_replace(lower(trim(origin)), _URL_PATTERN, "$1")
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as failure and pass pseudo-counts."""

    failures: float
    passes: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit to host failure rates by the method of moments, correcting for sampling variance.

        Hosts are weighted equally so that a very large host cannot dominate the prior.
        """
        rate = col("n_failed") / col("n_documents")
        mean, variance, mean_inv_count = host_stats.agg(
            avg(rate), var_pop(rate), avg(1 / col("n_documents"))
        ).first()
        min_strength, strength = _PRIOR_STRENGTHS
        if mean is None:
            return cls(0.0, min_strength)
        if 0 < mean < 1 and mean_inv_count < 1:
            correlation = (variance / (mean * (1 - mean)) - mean_inv_count) / (
                1 - mean_inv_count
            )
            if correlation > 0:
                strength = min(max(1 / correlation - 1, min_strength), strength)
        return cls(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    rule_results: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Compute ``n_documents``, ``n_failed``, ``host_failure_rate`` and ``host_kept`` per ``host``.

    Null hosts are excluded. A host is rejected only if both its smoothed and raw failure rates
    exceed ``max_failure_rate``, so the prior alone never rejects it.
    """
    host_stats = checkpoint(
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior = BetaPrior.fit(host_stats)
    n_failed = col("n_failed")
    n_documents = col("n_documents")
    smoothed_rate = (n_failed + prior.failures) / (
        n_documents + prior.failures + prior.passes
    )
    is_kept = least(smoothed_rate, n_failed / n_documents) <= max_failure_rate
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_kept": is_kept}
    )


def judge_quality(
    docs: DataFrame,
    origin: str = "source",
    further_rules: Mapping[str, str] = EXTENDED_RULES,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Flag whether each row passes all quality rules and comes from an accepted host.

    ``origin`` is the column of URLs or host names. The result has ``doc_id``, ``host``, the
    ``METRIC_COLUMNS`` for the full text, ``failed_rules``, ``base_failed``, ``host_failure_rate``,
    ``host_kept`` and ``kept``; other input columns are ignored. The text column is read once and
    never shuffled.

    Null or empty text has no words and fails ``too_short``. Rows without a host are evaluated on
    the rules alone. Duplicate rows each count towards their host's rate, and a host exactly at the
    threshold is kept. Empty input returns an empty result.
    """
    metrics_udf = make_broadcast_udf(
        docs.sparkSession, measure, ", ".join(f"{m} bigint" for m in METRIC_COLUMNS)
    )
    metrics = docs.select(
        "doc_id",
        extract_host(col(origin).cast("string")).alias("host"),
        metrics_udf(text_or_empty()).alias("measures"),
    )
    rules = {**further_rules, **BASE_RULES}
    failure_exprs = (when(expr(rules[name]), name) for name in sorted(rules))
    rule_results = checkpoint(
        metrics.select("doc_id", "host", "measures.*")
    ).withColumns(
        {
            "failed_rules": array_compact(array(*failure_exprs)),
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
        }
    )
    host_results = evaluate_hosts(rule_results, max_failure_rate).drop(
        "n_documents", "n_failed"
    )
    joined = join_lookup(rule_results, host_results, ["host"], "left").fillna(
        {"host_kept": True}
    )
    return joined.withColumn("kept", col("host_kept") & (size("failed_rules") == 0))


def drop_low_quality(
    docs: DataFrame,
    origin: str = "source",
    further_rules: Mapping[str, str] = EXTENDED_RULES,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all input columns unchanged.

    Rows with the same id (including null) are evaluated separately unless their text and origin
    also match.
    """
    origin_col = col(origin).alias("origin")
    failed_key_name = unique_column_name(docs, "failed")
    join_key = struct(row_key().alias("row"), origin_col)
    keyed_docs = docs.select(join_key.alias("doc_id"), "text", origin_col)
    results = judge_quality(keyed_docs, "origin", further_rules, max_failure_rate)
    failed_keys = checkpoint(
        results.filter("NOT kept")
        .select(col("doc_id").alias(failed_key_name))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(failed_keys), join_key == col(failed_key_name), "left_anti"
    )
