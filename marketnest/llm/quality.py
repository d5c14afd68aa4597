"""Quality rules as a ledger of failure bits.

``ledger`` measures every text once and stores, beside the measurements, one bit for each rule
that the text fails. Policies are versioned masks over these bits, so a new policy, or the
effect of leaving out a rule, needs the ledger only and never the texts.

Everything is built from Spark's own functions and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketnest.llm.texts import documents

SPACE = r"[\x20\x09-\x0D]+"

# Rules in bit order: name and the condition under which a text fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "2 * n_upper > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "some_repeated_words": "100 * n_repeat_words > 35 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
# Policies by version: the rules that reject a text.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "many_symbols", "repeated_lines", "upper_case", "word_length", "some_repeated_words"),
}


def mask(rules) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _n_repeat_words(words: Column, sorted_windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more; windows are sorted by hash."""
    hash_at = lambda i: F.get(sorted_windows, i)["h"]
    twice = F.filter(sorted_windows, lambda w, i: (w["h"] == hash_at(i - 1)) | (w["h"] == hash_at(i + 1)))
    covered = F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return F.size(F.array_distinct(covered))


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures``, for each row; a null text counts as empty.

    Windows are told apart by a 64-bit hash of their words. Columns besides doc_id and text
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    window = lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))
    places = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    split = words.select(
        "doc_id", "text", "words", F.sort_array(F.transform(places, window)).alias("windows"),
        F.array_remove(F.transform(F.split("text", "\n"), lambda line: F.when(line.rlike(r"[^\x20\x09-\x0D]"), line).otherwise("")), "").alias("lines"))
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _n_repeat_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_upper"))
    bits = sum((F.expr(rule).cast("long") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failures", bits)


def apply_policy(ledger_rows: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: whether no rule of the policy rejects the text."""
    return ledger_rows.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablations(ledger_rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects."""
    patterns = (ledger_rows.select(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))).alias("bits"))
                .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).cast("long").alias("bit"))
                                for rule in POLICIES[version]]))
    each = patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger and newest verdict of all documents."""
    judged = apply_policy(ledger(documents(spark, source_dir)), "v1")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failures").bitwiseAND(F.lit(mask(BASE_RULES))) != 0).alias("base_failed"), "kept",
                         "n_lines", "n_upper", "failures")
