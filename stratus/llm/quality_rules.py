"""Quality rules with a ledger: every rule is evaluated once per document and leaves one bit.

The ledger keeps the measurements and the failure bits. Policies are named, versioned sets of rules
applied to the stored bits, so that a new policy, or the question what a rule costs, needs no second
look at the texts. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import WORD_BREAK, let

#: Words in the windows whose repetition is measured.
WINDOW = 8

#: Rules in bit order: name and the SQL condition, over the measurements, under which a text fails.
#: New rules go to the end, so that the bits of stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Policies by name and version: the rules that reject a document.
POLICIES: dict[str, Sequence[str]] = {
    "base_v1": ("few_words", "repeated_windows"),
    "strict_v1": tuple(RULES),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def repeats(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda p, k: (p["hash"] == F.get(ordered, k - 1)["hash"]) | (p["hash"] == F.get(ordered, k + 1)["hash"]),
        )
        return F.sort_array(F.transform(same, lambda p: p["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        # Most texts repeat no window; only the others are sorted.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(let(pairs, repeats), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(let(hashes, windows), count))


def measure(text: Column) -> Column:
    """All measurements of a text, as one struct of long columns; a null text measures as empty."""
    text = F.coalesce(text, F.lit(""))

    def kept(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, F.lit(pattern), F.lit("")))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WORD_BREAK, -1), "")
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return F.struct(
        of_words.alias("of_words"),
        of_lines.alias("of_lines"),
        kept(WORD_BREAK).alias("word_chars"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"[^\p{Lu}]+").alias("n_capitals"),
    )


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements, and failed_bits with bit k set where rule k fails.

    An empty or null text has no words and fails only the rule on few words. Repeated rows each get
    their row.
    """
    # The rows pass through a generator, behind which no later filter or column repeats the measuring.
    measured = docs.select(F.col(id_column).alias("doc_id"), F.explode(F.array(measure(F.col(text_column)))).alias("m"))
    values = {
        "n_words": "m.of_words.n",
        "word_chars": "m.word_chars",
        "n_symbols": "m.n_symbols",
        "n_dup_lines": "m.of_lines.n - m.of_lines.distinct",
        "n_repeat_words": "m.of_words.repeated",
        "n_lines": "m.of_lines.n",
        "n_capitals": "m.n_capitals",
    }
    rows = measured.select("doc_id", *(F.expr(f"bigint({value})").alias(name) for name, value in values.items()))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failed_bits", sum(bits[1:], bits[0]))


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def passes(rules: Sequence[str]) -> Column:
    """Whether a ledger row fails none of the rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(rows: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of each policy costs: columns policy, rule, kept, kept_without, only_this.

    kept counts the documents that the policy keeps, kept_without those kept if the rule were
    dropped, only_this their difference. The ledger is first counted by bit pattern, so the work
    after that does not depend on the number of documents. An empty ledger gives no rows.
    """
    patterns = rows.groupBy("failed_bits").agg(F.count("*").alias("n"))
    trials = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(mask(rules)).cast("long").alias("all_bits"),
            F.lit(mask([r for r in rules if r != rule])).cast("long").alias("other_bits"),
        )
        for policy, rules in policies.items()
        for rule in rules
    ]
    tried = patterns.select("failed_bits", "n", F.explode(F.array(*trials)).alias("t")).select("failed_bits", "n", "t.*")
    counted = tried.groupBy("policy", "rule").agg(
        F.expr("sum(if(failed_bits & all_bits = 0, n, 0))").alias("kept"),
        F.expr("sum(if(failed_bits & other_bits = 0, n, 0))").alias("kept_without"),
    )
    return counted.withColumn("only_this", F.col("kept_without") - F.col("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The ledger with the verdicts of both policies: base_failed, and kept under the strict one."""
    rows = ledger(docs)
    return rows.withColumns({"base_failed": ~passes(POLICIES["base_v1"]), "kept": passes(POLICIES["strict_v1"])})
