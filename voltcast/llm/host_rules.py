"""Quality rules judged with a look at the host.

Every document is measured against simple text rules. One that passes them all is
kept, whatever else its host publishes. One that is too short or too repetitive is
rejected. The limits on symbols and on duplicate lines depend on the host: where
fewer documents fail than elsewhere, a document a little over the limit is more
likely a good one with a table or a list, so the limit is raised in proportion.
Hosts with few documents say little about themselves, so their failure rate is
shrunk towards the corpus rate by a beta prior fitted to all hosts.

Defined cases: a null or empty text has no words and fails; a null host is a
host of its own; repeated rows count once each; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import WORD, let, stored, words
from voltcast.operators.scalars import with_statistic

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PERCENT = 10
MAX_DUPLICATE_LINES_PERCENT = 30
# The limits of the best hosts are this many times the usual ones.
MOST_LENIENT = 2.0


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a ``window``-word run occurring at least twice, the first occurrence included."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (window - 1)), lambda i: F.xxhash64(F.slice(tokens, i, F.lit(window)))
    )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            same = lambda k, other: F.coalesce(F.get(pairs, other)["h"] == F.get(pairs, k)["h"], F.lit(False))
            repeats = F.filter(pairs_index(pairs), lambda k: same(k, k - 1) | same(k, k + 1))
            return F.sort_array(F.transform(repeats, lambda k: F.get(pairs, k)["i"]))

        def length(at: Column) -> Column:
            gaps = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return let(let(ordered, starts), length)

    distinct = lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(
        let(runs, lambda hashes: F.when(distinct(hashes), F.lit(0)).otherwise(covered(hashes)))
    )


def pairs_index(values: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - 1)


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))

    def measures(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
        )

    return let(words(text), measures)


def judge(docs: DataFrame, text: str = "text", host: str = "source",
          carry: Sequence[str] | None = None) -> DataFrame:
    """Each document's measures and verdict.

    Returns two structs: ``doc`` with the ``carry`` columns (default: all), and
    ``rules`` with the counts, ``base_failed`` (too short or too repetitive),
    ``host_failure_rate`` (shrunk) and ``kept``. The measured documents are
    written once; the verdict table has one row per host and is joined back by
    whichever join its size allows.
    """
    carry = list(docs.columns if carry is None else carry)
    measured = stored(
        docs.select(F.struct(*[docs[c] for c in carry]).alias("doc"), docs[host].alias("host"),
                    text_measures(docs[text]).alias("m")),
        "measured-documents",
    )
    m = F.col("m")
    base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)

    def failed(leniency: Column) -> Column:
        return (
            base_failed
            | (100 * m.n_symbols > MAX_SYMBOLS_PERCENT * leniency * m.n_words)
            | (100 * m.lines.n_dup_lines > MAX_DUPLICATE_LINES_PERCENT * leniency * m.lines.n_lines)
        )

    hosts = stored(host_rates(measured.select("host", failed(F.lit(1.0)).alias("failed"))), "host-verdicts")
    joined = measured.join(hosts.withColumnRenamed("host", "judged_host"),
                           F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.select("doc", F.struct(
        m.n_words, m.word_chars, m.n_symbols, m.lines.n_lines.alias("n_lines"),
        m.lines.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words, base_failed.alias("base_failed"),
        F.col("rate").alias("host_failure_rate"),
        (~failed(F.col("leniency"))).alias("kept"),
    ).alias("rules"))


def host_rates(failures: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior fitted to all hosts by moments, and its leniency.

    ``failures`` has columns ``host`` and ``failed``. The prior's mean is the
    corpus rate; its strength follows from how much the hosts' rates vary beyond
    what their sizes explain. Hosts that do not differ share the corpus rate.
    ``leniency`` is how many times lower than the corpus rate the host's rate is,
    between 1 and ``MOST_LENIENT``.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("k"))
    sums = hosts.agg(F.sum("n").alias("total"), F.sum("k").alias("fails"), F.count("*").alias("hosts"),
                     F.sum(F.col("k") * F.col("k") / F.col("n")).alias("squares"))
    mean = F.col("fails") / F.col("total")
    noise = mean * (1 - mean)
    # Between-host variance: the weighted variance of the rates less its binomial part.
    between = (F.col("squares") / F.col("total") - mean * mean) - noise * (F.col("hosts") - 1) / F.col("total")
    strength = F.when(between > noise * 1e-6, F.greatest(noise / between - 1, F.lit(0.0))).otherwise(1e6)
    prior = sums.select(mean.alias("prior_mean"), strength.alias("prior_strength"))
    rate = (F.col("k") + F.col("prior_mean") * F.col("prior_strength")) / (F.col("n") + F.col("prior_strength"))
    times_lower = F.when(rate > 0, F.col("prior_mean") / rate).otherwise(MOST_LENIENT)
    return with_statistic(hosts, prior).select(
        "host", rate.alias("rate"), F.greatest(F.lit(1.0), F.least(F.lit(MOST_LENIENT), times_lower)).alias("leniency"))
