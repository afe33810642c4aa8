"""Quality rules: base limits, then a decision list learned from labelled documents.

The list is an ordered set of threshold conjunctions such as
``symbols_per_word > 0.2 AND word_chars_per_word > 6``. A document that matches
one is rejected. The rules are plain Spark conditions, so they can be read,
reviewed and run in any query.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.text import GAP, read_corpus, words
from climetrics.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Labelled documents that the rules are learned from, chosen by a hash of their id; about this many at most.
TRAINING_ROWS = 20_000
CUTS_PER_CLASS = 16
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_MATCHES = 5

FEATURES = {
    "word_chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
}

Condition = tuple[str, str, float]


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (longs) of the whole text.

    A null or empty text counts 0 everywhere. Columns of these names are replaced.

    A text stays in its row: windows that repeat are found by sorting the hashes
    of a text's windows, in texts that have any. The measures leave through
    ``inline``, so that a filter on them can't be rewritten into filters that
    compute them over again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    last = F.size("m_words") - WINDOW_WORDS
    hashes = F.transform(F.sequence(F.lit(0), last),
                         lambda at: F.xxhash64(*(F.get("m_words", at + i) for i in range(WINDOW_WORDS))))
    sorted_windows = F.sort_array(F.transform("m_hashes", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    repeated = F.filter("m_sorted", lambda item, at: (item["value"] == F.get("m_sorted", at - 1)["value"])
                        | (item["value"] == F.get("m_sorted", at + 1)["value"]))
    starts = F.sort_array(F.transform(repeated, lambda item: item["at"]))
    window = F.lit(WINDOW_WORDS)
    covered = F.aggregate(F.transform("m_starts", lambda at, i: F.least(
        window, F.coalesce(F.get("m_starts", i + 1) - at, window))), F.lit(0), lambda total, words_of_one: total + words_of_one)
    measures = {
        "n_words": F.size("m_words"),
        "word_chars": F.length(F.array_join("m_words", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("m_lines") - F.size(F.array_distinct("m_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    kept = [name for name in docs.columns if name not in measures]
    return (docs.select(*kept, words(F.col("text")).alias("m_words"), lines.alias("m_lines"))
            .withColumn("m_hashes", F.when(last >= 0, hashes))
            .withColumn("m_sorted", F.when(F.size(F.array_distinct("m_hashes")) < F.size("m_hashes"), sorted_windows))
            .withColumn("m_starts", F.when(F.col("m_sorted").isNotNull(), starts))
            .select(*kept, F.inline(F.array(F.struct(*(value.cast("long").alias(name) for name, value in measures.items()))))))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def matches(rule: list[Condition]) -> Column:
    """The Spark condition of one rule."""
    met = F.lit(True)
    for feature, side, cut in rule:
        value = F.expr(FEATURES[feature])
        met = met & (value > cut if side == ">" else value <= cut)
    return met


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule rejects; the rules are tried in order."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(matches(rule), F.lit(False)).otherwise(kept)
    return kept


def _cuts(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds to try for each feature: midway between neighbouring quantiles of both classes."""
    shares = [i / (CUTS_PER_CLASS - 1) for i in range(CUTS_PER_CLASS)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(rule), shares, 1000).alias(name)
                                      for name, rule in FEATURES.items())).collect()
    cuts = {}
    for name in FEATURES:
        values = sorted({value for row in found for value in row[name] or []})
        cuts[name] = [(low + high) / 2 for low, high in zip(values, values[1:])]
    return cuts


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Good and bad rows by feature and by how many of its thresholds they exceed."""
    def exceeded(name: str) -> Column:
        value = F.expr(FEATURES[name])
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < value))

    places = F.array(*(F.struct(F.lit(name).alias("feature"), exceeded(name).alias("place"))
                       for name in FEATURES if cuts[name]))
    counted = (rows.select("bad", F.explode(places).alias("at")).groupBy("at.feature", "at.place")
               .agg(F.count_if(~F.col("bad")), F.count_if("bad")))
    return {(feature, place): (good, bad) for feature, place, good, bad in counted.collect()}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most: bad rows matched, times the information won about them."""
    counts = _counts(rows, cuts)
    best, most = None, 0.0
    for name, thresholds in cuts.items():
        own = [counts.get((name, place), (0, 0)) for place in range(len(thresholds) + 1)]
        good, bad = (sum(column) for column in zip(*own))
        for i, cut in enumerate(thresholds):
            for side, part in ((">", own[i + 1:]), ("<=", own[:i + 1])):
                good_in, bad_in = (sum(column) for column in zip(*part))
                if bad_in and bad:
                    gain = bad_in * (log2(bad_in / (good_in + bad_in)) - log2(bad / (good + bad)))
                    if gain > most + 1e-9:
                        best, most = (name, side, cut), gain
    return best


def _precision(rows: DataFrame, rule: list[Condition]) -> list[tuple[float, int]]:
    """Share of bad rows, and their number, among the matches of the rule cut after each of its conditions."""
    tests = [matches(rule[:n]) for n in range(1, len(rule) + 1)]
    counted = rows.agg(*(F.count_if(test & F.col("bad")) for test in tests), *(F.count_if(test) for test in tests)).first()
    return [(bad / total if total else 0.0, bad) for bad, total in zip(counted[:len(rule)], counted[len(rule):])]


def learn_rules(measured: DataFrame) -> list[list[Condition]]:
    """Learn a decision list from measured rows with a boolean ``bad`` and a doc_id.

    Two thirds of the rows grow a rule, condition by condition; the others prune
    it to its most precise beginning and decide whether it is good enough. The
    rows that a rule matches are set aside before the next one is learned. All
    counting is done by Spark; the driver sees counts by threshold only. Without
    rows of both classes there are no rules.
    """
    rows = measured.withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    cuts, rules = _cuts(rows), []
    while len(rules) < MAX_RULES and any(cuts.values()):
        rest = rows.where(verdict(rules))
        growing, rule = rest.where("grows"), []
        while len(rule) < MAX_CONDITIONS and (found := _best_condition(growing.where(matches(rule)), cuts)):
            rule.append(found)
        if not rule:
            break
        scores = _precision(rest.where("NOT grows"), rule)
        (precision, bad), kept = max((score, -n) for n, score in enumerate(scores, 1))
        if precision < MIN_PRECISION or bad < MIN_MATCHES:
            break
        rules.append(rule[:-kept])
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Learn the list from the labels (doc_id, quality 0 or 1) of ``docs``.

    At most about ``training_rows`` labelled documents are measured, chosen by a
    hash of their id. Only documents that pass the base limits teach anything.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = (known.where(F.pmod(F.xxhash64(F.lit(7), F.col("doc_id")), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return learn_rules(materialize(with_measures(labelled).where(~base_failed()).drop("text")))


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``."""
    return (with_measures(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return judge(docs, rules_from_labels(docs, read_corpus(spark, data_dir, "labels"))).drop("text")


def documents_of_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    measured = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return judge(measured, rules_from_labels(docs, labels)).where("kept").select("doc.*")
