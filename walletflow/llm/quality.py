"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one
failure bit per rule; a policy is a named set of rules, so trying another policy or
asking what a single rule removes needs only the stored bits, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.llm.corpus import read_table


@dataclass(frozen=True)
class Rule:
    """A rule's name and the SQL condition over the measurements under which a text fails."""

    name: str
    fails: str


# The position of a rule is its bit; add new rules at the end so that stored ledgers stay readable.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * word_chars"),
    Rule("repeated_lines", "n_lines >= 10 AND 100 * n_dup_lines > 50 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("word_length", "word_chars > 15 * n_words OR word_chars < 2 * n_words"),
)

BASE_POLICY = ("too_short", "repeated_phrases")
POLICIES = {
    "base": BASE_POLICY,
    "v1": BASE_POLICY + ("symbols", "repeated_lines"),
    "v2": BASE_POLICY + ("symbols", "repeated_lines", "capitals", "word_length"),
}
CURRENT_POLICY = "v2"

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")
_SPACE = r"[\\x20\\x09-\\x0D]+"
_WORD_CHAR = r"[^\\x20\\x09-\\x0D]"

# Words inside three-word windows that occur more than once: windows are sorted by hash, a
# window next to an equal one is repeated, and each adds the words up to the next one.
_REPEATED_STARTS = """
  sort_array(transform(
    filter(_sorted, (x, i) -> (i > 0 AND _sorted[i - 1].h = x.h)
                              OR (i < size(_sorted) - 1 AND _sorted[i + 1].h = x.h)),
    x -> x.i))
"""
_COVERED_WORDS = """
  aggregate(_starts, named_struct('covered', 0L, 'next', 0),
    (acc, i) -> named_struct('covered', acc.covered + i + 3 - greatest(i, acc.next), 'next', i + 3),
    acc -> acc.covered)
"""


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one measurement column per entry of ``MEASUREMENTS``; NULL texts measure 0."""
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_text", value).withColumn(
        "_words", F.expr(f"array_remove(split(_text, '{_SPACE}'), '')")).withColumn(
        "_lines", F.expr(f"filter(split(_text, '\\n'), x -> x rlike '{_WORD_CHAR}')"))
    counted = split.select(
        *docs.columns, "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.expr("""CASE WHEN size(_words) < 4 THEN array() ELSE
                  transform(sequence(0, size(_words) - 3),
                            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END""").alias("_windows"))
    ordered = counted.drop("_words").withColumn(
        "_sorted", F.expr("""CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN array()
                             ELSE sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END"""))
    starts = ordered.drop("_windows").withColumn("_starts", F.expr(_REPEATED_STARTS)).drop("_sorted")
    return starts.withColumn("n_repeat_words", F.expr(_COVERED_WORDS)).drop("_starts")


def rule_mask(names) -> int:
    """The bits of the named rules."""
    known = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
    return sum(known[name] for name in set(names))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failed_rules``, one bit per rule that the text fails.

    A NULL or empty text has no words and fails ``too_short``. Rows are neither dropped nor
    merged, so repeated rows get equal entries. Input columns that carry a measurement's
    name are replaced.
    """
    clean = docs.drop(*(c for c in docs.columns if c in (*MEASUREMENTS, "failed_rules")))
    bits = " | ".join(f"IF({rule.fails}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES))
    measured = measure(clean, text)
    # Exploding a single value keeps filters on the bits above this step. Pushed below it, they would
    # measure every text again for each mention of a measurement.
    return measured.select("*", F.explode(F.array(F.expr(bits))).alias("failed_rules"))


def passes(policy: str | tuple = CURRENT_POLICY, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of a policy (a name of ``POLICIES`` or rule names)."""
    mask = rule_mask(POLICIES[policy] if isinstance(policy, str) else policy)
    return F.col(failed_rules).bitwiseAND(F.lit(mask)) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy removes: ``rule, failing, only_this``.

    ``only_this`` counts the rows that would return if the rule were dropped. Rows are first
    counted per combination of failure bits, so only a handful of rows is shuffled.
    """
    names = POLICIES[policy]
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(rule_mask(names))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(rule_mask([n])).cast("long").alias("bit"))
                                for n in names))).alias("r")
    return combinations.select("bits", "count", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this"))


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    ledger = rule_ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes().alias("kept"), "failed_rules")
