"""Quality rules for documents, judged per document and per host.

Each text is measured in one pass of built-in functions.  A document fails
when it has too few words, repeats itself or is full of symbols.  Failures are
then counted per host; small hosts borrow strength from all others through a
beta prior fitted to the hosts' own failure rates, and every document of a
host whose shrunk failure rate is too high is rejected with it.

Null texts count as empty ones.  Documents without a host are judged on their
own rules only.  Repeated rows are judged alike, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators.joins import join_small
from skirmish.session import run_dir
from skirmish.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Symbols per hundred characters of words.
MAX_SYMBOL_PERCENT = 10
MAX_HOST_FAILURE_RATE = 0.8
# Rejected hosts are broadcast up to this many, else joined by a shuffle.
BROADCAST_HOSTS = 200_000

_SPACE = r"[ \t-\r]+"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.arrays_zip(hashes.alias("h"),
                                           F.sequence(F.lit(0), F.size(hashes) - 1).alias("at")))
        places = _let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                     | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["at"]))
        # Each window covers three words, or as many as there are before the next one.
        return _let(F.sort_array(places), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, b: a + b))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(covered(h)))


def measure_text(text: Column) -> Column:
    """The counts the rules use, as one struct of longs: words, characters in
    words, symbols, lines equal to an earlier line, and words in repeated
    three-word windows."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = (
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
    return _let(F.struct(*(c.alias(n) for c, n in zip(counts, ("w", "s", "d"), strict=True))),
                lambda x: F.struct(
                    x["w"]["n_words"].cast("long").alias("n_words"),
                    x["w"]["word_chars"].cast("long").alias("word_chars"),
                    x["s"].cast("long").alias("n_symbols"),
                    x["d"].cast("long").alias("n_dup_lines"),
                    x["w"]["n_repeat_words"].cast("long").alias("n_repeat_words")))


def rejected_hosts(judged: DataFrame, host: str, failed: str,
                   max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Hosts whose shrunk failure rate is above ``max_rate``, with that rate.

    The prior's mean is the failure rate over all documents; its strength
    comes from how much the hosts' rates differ beyond what their sizes
    explain.  Hosts that differ no more than that share the mean rate.
    """
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("docs"), F.sum(F.col(failed).cast("long")).alias("failures")))
    total = hosts.agg(F.sum("docs").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts"),
                      F.sum(F.col("docs") * F.col("docs")).alias("squares"),
                      F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("spread")).first()
    rate, shrink = 0.0, 0.0
    if total.n:
        rate = total.f / total.n
        within = rate * (1 - rate)
        free = total.n - total.squares / total.n
        between = total.spread - total.n * rate * rate - (total.hosts - 1) * within
        scale = (free - (total.hosts - 1)) * within
        # The correlation of failures within a host: 0 if hosts are alike, 1 if each is all or nothing.
        shrink = min(max(between / scale, 0.0), 1.0) if scale > 0 else 0.0
    # With prior strength (1 - c) / c, the posterior mean is (f + rate * strength) / (n + strength).
    shrunk = ((F.col("failures") * shrink + rate * (1 - shrink))
              / (F.col("docs") * shrink + (1 - shrink)))
    return hosts.select(host, shrunk.alias("failure_rate")).where(F.col("failure_rate") > max_rate)


def judge_documents(spark: SparkSession, docs: DataFrame, columns: list[str], text: str = "text",
                    host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every document's ``columns`` as the struct ``row``, with ``measures``
    (see :func:`measure_text`), ``base_failed`` and ``kept``.

    The measured rows are written once to the session's shared folder, so that
    counting failures per host and joining the verdicts back read the texts once.
    """
    m = F.col("measures")
    failed = ((m["n_words"] < MIN_WORDS)
              | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]))
    noisy = 100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"]
    path = run_dir(spark, "measured")
    (docs.select(F.struct(*columns).alias("row"), F.col(host).alias("host"),
                 measure_text(F.col(text)).alias("measures"))
     .withColumn("base_failed", failed).withColumn("failed", failed | noisy).write.parquet(path))
    judged = spark.read.parquet(path)
    hosts = rejected_hosts(judged, "host", "failed", max_host_rate)
    # Few hosts fail as a whole, so documents seldom have to move to their verdicts.
    return (join_small(judged, hosts, "host", "left", BROADCAST_HOSTS)
            .select("row", "measures", "base_failed",
                    (~F.col("failed") & F.col("failure_rate").isNull()).alias("kept")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the rules and their hosts' verdicts keep, unchanged."""
    return judge_documents(spark, docs, docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return judge_documents(spark, docs, ["doc_id"]).select(
        "row.doc_id", *(F.col("measures")[c].alias(c) for c in _MEASURES), "base_failed", "kept")
