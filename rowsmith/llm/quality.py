"""Document quality rules whose limits follow the record of the document's host.

Every document is measured against a few rules.  Failures are counted by host,
and each host's failure rate is drawn towards the rate of all hosts by a beta
prior that is itself fitted to the hosts: a host with few documents says
little, one with many speaks for itself.  A host whose rate stays well above
that of the others is held to stricter limits, the more so the more of its
documents fail.  No host is thrown out as a whole, so its good documents stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

#: Most symbols per word, largest share of repeated lines and of words in repeated 3-word windows:
#: for most hosts, and for one whose documents all fail.
USUAL_LIMITS = {"symbols": 0.2, "lines": 0.4, "windows": 0.5}
STRICT_LIMITS = {"symbols": 0.1, "lines": 0.2, "windows": 0.15}
#: A host is suspect when its shrunk odds of failure are this many times those of all other hosts.
SUSPECT_TIMES = 2.0


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, as ``doc_id``, ``source`` and the measures.

    ``n_repeat_words`` counts the words that stand in a 3-word window found
    more than once in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    symbols = sum((F.octet_length("text") - F.octet_length(F.replace("text", F.lit(c))) for c in SYMBOLS), F.lit(0))
    counted = split.select("doc_id", "source", F.transform("words", lambda w: F.xxhash64(w)).alias("prints"),
                           F.size("words").cast("long").alias("n_words"),
                           F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                           symbols.cast("long").alias("n_symbols"),
                           F.size("lines").cast("long").alias("n_lines"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    counts = [c for c in counted.columns if c != "prints"]

    def window(first: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(first, F.get("prints", i + 1), F.get("prints", i + 2)).alias("print"), i.alias("place"))

    marks = F.transform(F.slice("prints", F.lit(1), F.greatest(F.size("prints") - 2, F.lit(0))), window)
    windows = counted.select(*counts, F.sort_array(marks).alias("marks"))
    # Equal windows now stand side by side.
    repeated = F.filter("marks", lambda x, i: F.coalesce(x["print"] == F.get("marks", i + 1)["print"], F.lit(False))
                        | F.coalesce(x["print"] == F.get("marks", i - 1)["print"], F.lit(False)))
    placed = windows.select(*counts, F.sort_array(F.transform(repeated, lambda x: x["place"])).alias("places"))
    # A window covers three words, fewer when the next repeated window starts among them.
    covered = F.aggregate(
        F.transform("places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return placed.select(*counts, covered.alias("n_repeat_words"))


def breaks(strictness: Column) -> Column:
    """Whether a document is beyond the limits; ``strictness`` moves them from the usual (0) to the strict ones (1)."""
    limit = {k: F.lit(usual) - strictness * (usual - STRICT_LIMITS[k]) for k, usual in USUAL_LIMITS.items()}
    return ((F.col("n_symbols") > limit["symbols"] * F.col("n_words"))
            | (F.col("n_dup_lines") > limit["lines"] * F.col("n_lines"))
            | (F.col("n_repeat_words") > limit["windows"] * F.col("n_words")))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is suspect.

    The prior's mean is the failure rate of all documents, its weight the one
    that explains how far hosts' rates lie apart (method of moments).  Hosts
    that differ no more than chance allows all get the common rate.  A host is
    held against all others together, so that a large one can't set its own
    standard; their rate is shrunk in the same way.
    """
    failed = F.col("base_failed") | breaks(F.lit(0.0))
    hosts = measured.groupBy("source").agg(F.count("*").alias("n_docs"),
                                           F.sum(failed.cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    overall = hosts.agg(F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
                        F.sum("n_failed").alias("failed"),
                        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                        F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares"))
    spread = hosts.crossJoin(F.broadcast(overall)).agg(
        F.sum(F.col("n_docs") * (rate - F.col("mean")) ** 2).alias("spread"),
        *(F.first(c).alias(c) for c in ("docs", "failed", "hosts", "mean", "squares")))
    noise = (F.col("hosts") - 1) * F.col("mean") * (1 - F.col("mean"))
    between = F.try_divide(F.col("spread") - noise, F.col("docs") - F.col("squares") / F.col("docs"))
    weight = F.when(between > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0))) \
        .otherwise(F.lit(1e9))
    prior = spread.select("docs", "failed", "mean", F.coalesce(weight, F.lit(1e9)).alias("weight"))

    def shrink(failed: Column, docs: Column) -> Column:
        return (failed + F.col("mean") * F.col("weight")) / (docs + F.col("weight"))

    shrunk = shrink(F.col("n_failed"), F.col("n_docs"))
    others = shrink(F.col("failed") - F.col("n_failed"), F.col("docs") - F.col("n_docs"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "source", "n_docs", "n_failed", shrunk.alias("host_rate"),
        (shrunk * (1 - others) > SUSPECT_TIMES * others * (1 - shrunk)).alias("suspect"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks documents of fewer than 50 words and those in which
    more than half of the words stand in repeated 3-word windows.  ``kept`` is
    false for them and for documents beyond the limits that their host's
    record sets.  Documents without a source count as one host.  Repeated rows
    each get a row; an empty table gives none; columns other than ``doc_id``,
    ``text`` and ``source`` are dropped.
    """
    measured = cut_lineage(measure(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    hosts = host_verdicts(measured).select(F.col("source").alias("host"), "host_rate", "suspect")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    broken = breaks(F.when(F.col("suspect"), F.col("host_rate")).otherwise(0.0))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~broken).alias("kept"), "source", "host_rate")
