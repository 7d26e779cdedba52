"""Document quality rules with verdicts on whole hosts.

Own rules measure each text. Their failures are then counted by host, and a host's failure
rate is shrunk towards the corpus by an empirical beta prior, so that a host with few documents
is not condemned by them. Documents of hosts whose shrunk rate is too high are not kept. All of
it is built-in column functions: texts are measured where they are read, and only counts by
host are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.tables import stored

SPACE = r"[ \t-\r]+"
WINDOW = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the own rules' measures of each whole text and ``base_failed``.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in five-word windows found twice or
    more). A null text has no words. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.withColumn("_words", F.transform(_words(text), lambda word: F.xxhash64(word))).withColumn(
        "_lines", F.transform(lines, lambda line: F.xxhash64(line))
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    )
    hashed = (
        counted.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, SPACE, "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", F.when(F.size("_words") > WINDOW, windows))
        .drop("_words", "_lines")
    )
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    places = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    marked = hashed.withColumn("_places", F.when(repeats, F.sort_array(places))).drop("_windows")
    repeated = F.expr(
        "sort_array(transform(filter(_places, (p, k) -> p.h = get(_places, k - 1).h or p.h = get(_places, k + 1).h), p -> p.i))"
    )
    covered = F.expr(
        f"aggregate(_repeated, struct(0L as n, -{WINDOW} as last),"
        f" (s, i) -> struct(s.n + least({WINDOW}, i - s.last) as n, i as last), s -> s.n)"
    )
    return (
        marked.withColumn("_repeated", repeated)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("_places", "_repeated")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )


def host_verdicts(judged: DataFrame, host_col: str, most_failures: float = 0.5) -> DataFrame:
    """Hosts with their failures, shrunk failure rate, and ``host_failed``.

    The beta prior's mean is that of all hosts' rates, each host weighing the same. Its strength
    comes from how far hosts lie from that mean beyond chance, which only hosts with several
    documents can tell: each weighs 1 - 1/n. Hosts that agree more than chance allows give a strong
    prior, so all stay near the mean. A host fails if its own rate is too high and the shrunk one
    too, so no clean host is condemned for a bad corpus. Documents without a host are not grouped.
    """
    hosts = (
        judged.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("_host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    weight = 1 - 1 / F.col("n_docs")
    sums = hosts.agg(F.avg(rate), F.sum(weight), F.sum(weight * rate), F.sum(rate * (1 - rate))).first()
    mean, weights, rates, chance = (value or 0.0 for value in sums)
    # Without a host of several documents nothing is known of their spread, and the prior is weakest.
    between = max(((1 - 2 * mean) * rates - chance) / weights + mean**2, 1e-6) if weights else 1.0
    strength = max(1.0, mean * (1 - mean) / between - 1)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    failed = (rate > most_failures) & (shrunk > most_failures)
    return hosts.withColumn("host_failure_rate", shrunk).withColumn("host_failed", failed)


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", keep_text: bool = False) -> DataFrame:
    """``docs`` with all measures, ``host_failure_rate`` and ``kept``.

    ``kept`` is false where the own rules fail or the host does. A document without a host is
    judged by its own rules alone. The texts are measured once; ``keep_text`` says whether they
    are carried along.
    """
    rows = measured(docs, text_col)
    rows = stored(rows if keep_text else rows.drop(text_col), "quality")
    hosts = host_verdicts(rows, host_col).select("_host", "host_failure_rate", "host_failed")
    return (
        rows.join(hosts, rows[host_col] == hosts["_host"], "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
        .drop("_host", "host_failed")
    )


def passing(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with the measures.

    Texts stay where they are: failing hosts are broadcast where they are few enough.
    """
    rows = stored(measured(docs, text_col), "quality")
    failing = stored(host_verdicts(rows, host_col).filter("host_failed").select(F.col("_host").alias(host_col)), "failing-hosts")
    return rows.filter(~F.col("base_failed")).join(bounded_broadcast(failing), host_col, "left_anti")
