"""Quality rules judged per text and per host.

Single texts fail on their own measures.  A host whose texts fail too often
is rejected as a whole: its failure rate is shrunk towards the rate of all
hosts, so that a host with few texts isn't condemned by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.operators.sizing import bounded
from cellcast.session import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD = r"[^\\x20\\x09-\\x0D]+"


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and names it in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


# Hashes of the 3-word windows.  Equal neighbours in sorted order are repeats; the
# low bits of each sorted value hold the window's place, the rest its hash.
_WINDOWS = "transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))"
_REPEATED_PLACES = _let(
    "cast(pow(2, ceil(log2(size(g) + 1))) as bigint) - 1", "m",
    _let("sort_array(transform(g, (x, i) -> (x & ~m) | i))", "s",
         "sort_array(transform(filter(s, (x, i) -> (i > 0 and (s[greatest(i - 1, 0)] & ~m) = (x & ~m))"
         " or (i < size(s) - 1 and (s[least(i + 1, size(s) - 1)] & ~m) = (x & ~m))), x -> x & m))"))
_COVERED = _let(
    _REPEATED_PLACES, "p",
    "aggregate(transform(p, (x, i) -> if(i < size(p) - 1, least(3, p[least(i + 1, size(p) - 1)] - x), 3)),"
    " 0L, (a, x) -> a + x)")
_REPEAT_WORDS = ("if(size(w) < 4, 0L, "
                 + _let(_WINDOWS, "g", f"if(size(array_distinct(g)) = size(g), 0L, {_COVERED})") + ")")


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; all are 0 for a null or blank text.

    ``n_words`` runs of anything but ASCII white space, ``word_chars`` code
    points in them, ``n_symbols`` of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, and ``n_repeat_words`` words that lie in a
    3-word window found at least twice.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(F.array(F.struct(F.regexp_extract_all(whole, F.lit(r"[^\x20\x09-\x0D]+"), 0).alias("w"),
                                        whole.alias("t"), lines.alias("l"))), lambda x: F.struct(
        F.size(x["w"]).cast("long").alias("n_words"),
        F.length(F.array_join(x["w"], "")).cast("long").alias("word_chars"),
        F.regexp_count(x["t"], F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).cast("long").alias("n_dup_lines"),
        x["w"].alias("w")))[0]


def measured(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the measures of column ``text``."""
    found = docs.select(*[F.col(f"`{c}`") for c in keep], text_measures(F.col(f"`{text}`")).alias("_m"))
    return found.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"_m.{m}").alias(m) for m in MEASURES[:-1]],
                        F.expr(_let("_m.w", "w", _REPEAT_WORDS)).alias("n_repeat_words"))


def fails(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a text fails by itself: too short, or mostly repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def share(units: DataFrame, hits: str) -> float:
    """Sum of column ``hits`` over the sum of ``n``; 0 for an empty table."""
    seen = units.agg(F.sum(hits), F.sum("n")).first()
    return (seen[0] or 0) / (seen[1] or 1)


def prior_strength(units: DataFrame, hits: str, mean: float) -> float:
    """How many trials the beta prior of units' rates counts for.

    ``units`` has ``n`` trials and ``hits`` among them.  The variance of rates,
    weighted by trials, less what counting alone explains is that of the prior.
    """
    seen = units.where("n > 0").agg(F.sum(F.col(hits) ** 2 / F.col("n")), F.sum("n"), F.count("*")).first()
    spread = mean * (1 - mean)
    if not seen[2]:
        return 1.0
    between = seen[0] / seen[1] - mean ** 2 - spread * seen[2] / seen[1]
    return spread / min(max(between, spread / 1000), spread / 2) - 1


def shrunk_rates(rows: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: ``n`` texts, ``n_failed``, and ``rate``, the mean of its beta posterior.

    The prior has the mean and the variance of the rates over all hosts, less
    the variance that counting alone explains.  Null is a host of its own.
    """
    hosts = rows.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    hosts = materialize(hosts)
    mean = min(max(share(hosts, "n_failed"), 1e-6), 1 - 1e-6)
    strength = prior_strength(hosts, "n_failed", mean)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n") + strength))


def judge_by_host(docs: DataFrame, text: str, host: str, keep: list[str], max_rate: float = 0.5) -> DataFrame:
    """Measures of every text, ``base_failed`` and ``kept``.

    A text is kept if it passes its own rules and its host's shrunk failure
    rate is at most ``max_rate``.  Null and empty texts fail; a null host is
    judged like any other; repeated rows each count and each get a verdict.
    """
    columns = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{host}`").alias("_host"),
                          F.col(f"`{text}`").alias("_text"))
    rows = materialize(measured(columns, "_text", [*keep, "_host"]).withColumn("base_failed", fails()))
    bad = shrunk_rates(rows, "_host", "base_failed").where(F.col("rate") > max_rate)
    bad = bad.select(F.col("host").alias("_bad"), F.lit(True).alias("_rejected"))
    found = rows.join(bounded(bad), F.col("_host").eqNullSafe(F.col("_bad")), "left")
    kept = ~F.col("base_failed") & F.col("_rejected").isNull()
    return found.select(*keep, *MEASURES, "base_failed", kept.alias("kept"))
