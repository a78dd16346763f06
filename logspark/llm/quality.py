"""Quality rules on documents, with verdicts on whole hosts.

A document fails by its own text when it is too short or mostly repeats
itself.  A host (site, feed, source) of which nearly all documents fail is not
worth keeping for the few that slip through, so its other documents are
rejected too.  A host with few documents says little about itself: its failure
rate is shrunk towards the rate of all hosts, by a beta prior fitted to how
much the hosts' rates differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import WORD, fresh_name, settle, words
from logspark.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.8

#: Windows of three words, each with its place, sorted so that equal ones are neighbours.
_WINDOWS = """sort_array(transform(
    sequence(0, size(w) - 3), i -> struct(w[i] AS a, w[i + 1] AS b, w[i + 2] AS c, i AS at)))"""
#: The places of windows that have an equal neighbour, in order.
_REPEATED = """sort_array(transform(filter(
    transform(s, (x, i) -> struct(x.at AS at,
        (x.a = get(s, i - 1).a AND x.b = get(s, i - 1).b AND x.c = get(s, i - 1).c)
        OR (x.a = get(s, i + 1).a AND x.b = get(s, i + 1).b AND x.c = get(s, i + 1).c) AS same)),
    x -> x.same), x -> x.at))"""
#: Words that these windows cover: each window adds those after the last word counted.
_COVERED = """aggregate(p, named_struct('n', 0L, 'next', 0),
    (acc, at) -> named_struct('n', acc.n + at + 3 - greatest(at, acc.next), 'next', at + 3), acc -> acc.n)"""


def _repeat_words(w: str) -> Column:
    # Each step is bound to a name by mapping over an array of one, so it is computed once per text.
    return F.expr(f"""CASE WHEN size({w}) < 4 THEN 0L ELSE
        transform(transform(transform(array({w}), w -> {_WINDOWS}), s -> {_REPEATED}), p -> {_COVERED})[0] END""")


def text_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the struct ``into``: measures of each text and ``base_failed``.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words inside three-word windows that occur twice or
    more, the first occurrence included).  A null text counts as empty.
    """
    w = fresh_name(docs, "words")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    n_words, repeats = F.size(w).cast("long"), _repeat_words(w)
    measured = docs.withColumn(w, words(F.col(text))).withColumn(
        into,
        F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
            .cast("long").alias("n_dup_lines"),
            repeats.alias("n_repeat_words"),
        ),
    )
    m = F.col(into)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    return measured.withColumn(into, m.withField("base_failed", failed)).drop(w)


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """From ``(host, failed)`` rows: per host its counts, shrunk failure rate and verdict.

    The prior is the beta distribution whose mean is the failure rate of all
    documents and whose width matches how much the hosts differ beyond chance
    (one-way analysis of variance).  A host is rejected when both its own and
    its shrunk rate exceed ``max_rate``.
    """
    hosts = settle(judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    t = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("k"),
        F.sum(F.col("n_docs").cast("double") * F.col("n_docs")).alias("nn"),
        F.sum(F.col("n_docs") * rate * rate).alias("krr"),
        F.sum(F.col("n_docs") * rate * (1 - rate)).alias("within"),
    ).first()
    a, b = beta_prior(t.hosts, t.n or 0, t.k or 0, t.nn or 0.0, t.krr or 0.0, t.within or 0.0)
    shrunk = (F.col("n_failed") + a) / (F.col("n_docs") + a + b)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "rejected", (rate > max_rate) & (shrunk > max_rate))


def beta_prior(hosts: int, n: int, k: int, nn: float, krr: float, within: float) -> tuple[float, float]:
    """Beta parameters from the hosts' totals, by the moments of the failure rates.

    ``nn`` is the sum of squared host sizes, ``krr`` that of size times squared
    rate, ``within`` that of size times rate times its complement.
    """
    mean = (k + 0.5) / (n + 1)
    likeness = 0.0
    if hosts > 1 and n > hosts:
        between, inside = max(0.0, krr - k * k / n) / (hosts - 1), within / (n - hosts)
        typical = (n - nn / n) / (hosts - 1)
        if between + (typical - 1) * inside > 0:
            likeness = (between - inside) / (between + (typical - 1) * inside)
    likeness = min(max(likeness, 0.001), 0.5)
    weight = (1 - likeness) / likeness
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", into: str = "quality",
                    max_rate: float = MAX_HOST_RATE, broadcast_hosts: int = 100_000) -> DataFrame:
    """Add the struct ``into``: the measures of ``text_measures`` and ``kept``.

    ``kept`` is false for a document that fails by itself or whose host is
    rejected.  Documents with a null host form one host.  Every input row comes
    back once, repeated rows too; a column called ``into`` is replaced.
    Texts are read twice and never shuffled while the rejected hosts are at
    most ``broadcast_hosts``.
    """
    measured = text_measures(docs, text, into)
    verdicts = host_verdicts(measured.select(F.col(host).alias("host"), F.col(f"{into}.base_failed").alias("failed")),
                             max_rate)
    key, bad = fresh_name(measured, "host_key"), fresh_name(measured, "host_rejected")
    rejected = verdicts.where("rejected").select(F.col("host").alias(key), F.lit(True).alias(bad))
    joined = measured.join(broadcast_if_small(rejected, broadcast_hosts), F.col(host).eqNullSafe(F.col(key)), "left")
    kept = ~F.col(into).base_failed & F.col(bad).isNull()
    return joined.withColumn(into, F.col(into).withField("kept", kept)).drop(key, bad)


def document_verdicts(docs: DataFrame, text: str = "text", host: str = "source", into: str = "quality",
                      max_rate: float = MAX_HOST_RATE, broadcast_hosts: int = 100_000) -> DataFrame:
    """As ``judge_documents``, without the texts: these are read once, and only their measures are kept.

    The struct ``into`` also has ``host_failure_rate``, the shrunk share of the
    host's documents that fail by themselves.
    """
    measured = settle(text_measures(docs, text, into).drop(text))
    key, rate, bad = (fresh_name(measured, c) for c in ("host_key", "host_rate", "host_rejected"))
    verdicts = host_verdicts(measured.select(F.col(host).alias("host"), F.col(f"{into}.base_failed").alias("failed")),
                             max_rate).select(F.col("host").alias(key), F.col("failure_rate").alias(rate),
                                              F.col("rejected").alias(bad))
    joined = measured.join(broadcast_if_small(verdicts, broadcast_hosts), F.col(host).eqNullSafe(F.col(key)), "left")
    return joined.withColumn(into, F.col(into).withField("kept", ~F.col(into).base_failed & ~F.col(bad)).withField(
        "host_failure_rate", F.col(rate))).drop(key, rate, bad)
