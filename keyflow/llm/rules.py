"""Quality rules whose cutoffs are set so that few good documents are lost.

Each rule measures one fault of a text in thousandths. Documents that people
labelled as good show how often a cutoff would reject wrongly. Per stratum, such
as a language, a cutoff is used only if an exact binomial test shows that its rate
of false rejections stays under the limit. The tests share one error probability
(divided by their number), so all cutoffs hold together. Along one rule, cutoffs
are tried from the most lenient on and the first failure ends the search, which
needs no further correction.

Everything here is a column expression; texts are read once and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import keep

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Each rule's fault and what it is a share of.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame, *columns: str) -> DataFrame:
    """Counts over each whole text, beside the named columns.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols`` of
    ``#*$%&|<>``; ``n_capitals`` from A to Z; ``n_lines`` with a word and
    ``n_dup_lines`` that equal an earlier one; ``n_repeat_words``, the words in runs of
    three that the text has twice or more. Null has no words, so all counts are 0.

    To find repeated runs, each run's hash and place share one number, and sorting
    these brings equal runs together. The hash keeps at least 44 bits up to a million
    words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(*columns, text.alias("_text")).select(
        *columns,
        F.array_remove(F.split("_text", f"[{SPACES}]+"), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        _without(F.col("_text"), SPACES).cast("long").alias("word_chars"),
        (F.char_length("_text") - _without(F.col("_text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.char_length("_text") - _without(F.col("_text"), CAPITALS)).cast("long").alias("n_capitals"),
    )
    counts = [*columns, "word_chars", "n_symbols", "n_capitals"]
    runs = F.greatest(F.size("_words") - 2, F.lit(0))
    three = F.arrays_zip(*(F.slice("_words", k, runs).alias(f"w{k}") for k in (1, 2, 3)))
    runs_of_three = texts.select(
        *counts,
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        three.alias("_three"),
        (F.pow(F.lit(2), F.ceil(F.log2(F.size("_words") + 1))).cast("long") - 1).alias("_places"),
    )
    counts += ["n_words", "n_lines", "n_dup_lines"]
    packed = F.expr("transform(_three, (x, i) -> (xxhash64(x.w1, x.w2, x.w3) & ~_places) | cast(i as bigint))")
    ordered = runs_of_three.select(*counts, "_places", F.sort_array(packed).alias("_runs"))
    pairs = F.greatest(F.size("_runs") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("_runs", F.lit(1), pairs).alias("a"), F.slice("_runs", F.lit(2), pairs).alias("b"))
    equal = F.filter(neighbours, lambda x: x["a"].bitwiseXOR(x["b"]).between(0, F.col("_places")))
    places = ordered.select(*counts, "_places", equal.alias("_equal"))
    covered = F.expr(
        "size(array_distinct(flatten(transform(_equal, x -> array(x.a & _places, (x.a & _places) + 1,"
        " (x.a & _places) + 2, x.b & _places, (x.b & _places) + 1, (x.b & _places) + 2)))))"
    )
    return places.select(*counts, covered.cast("long").alias("n_repeat_words"))


def allowed_losses(rows: Column, limit: float, error: Column) -> Column:
    """The most false rejections among ``rows`` that still prove a rate under ``limit``; -1 if none would.

    Sums exact binomial probabilities, kept as logarithms, while they stay within ``error``.
    """
    start = F.struct(
        (rows * F.log1p(F.lit(-limit))).alias("log_p"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("most")
    )

    def add(state: Column, k: Column) -> Column:
        total = state["sum"] + F.exp(state["log_p"])
        step = F.log((rows - k) / (k + 1)) + F.log(F.lit(limit / (1 - limit)))
        return F.struct(
            (state["log_p"] + step).alias("log_p"), total.alias("sum"),
            F.when(total <= error, k).otherwise(state["most"]).alias("most"),
        )

    last = F.ceil(rows * limit).cast("long")
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.least(last, rows - 1)), start, add, lambda state: state["most"])


def _shares() -> Column:
    """The faults of one document as an array of (rule, value in thousandths)."""
    return F.array(*(
        F.struct(F.lit(name).alias("rule"), F.floor(1000 * F.col(part) / F.greatest(whole, F.lit(1))).alias("value"))
        for name, (part, whole) in RULES.items()
    ))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, max_loss: float, error: float) -> DataFrame:
    """One row per stratum, ``(stratum, cutoffs)``: a document whose value is over a rule's cutoff is rejected."""
    good = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("quality")).where("quality = 1")
    rows = measures.join(good, measures["doc_id"] == good["_id"], "left_semi").select("stratum", F.explode(_shares()).alias("x"))
    bins = rows.groupBy("stratum", "x.rule", "x.value").count()
    own = Window.partitionBy("stratum", "rule")
    bins = bins.withColumns({
        "n": F.sum("count").over(own), "lost": F.sum("count").over(own.orderBy(F.desc("value"))),
    })
    sizes = bins.groupBy("stratum", "rule").agg(F.first("n").alias("n"))
    sizes = sizes.withColumn("error", F.lit(error) / F.count("*").over(Window.partitionBy(F.lit(0))))
    most = sizes.select("stratum", "rule", allowed_losses(F.col("n"), max_loss / len(RULES), F.col("error")).alias("most"))
    most = most.withColumnsRenamed({"stratum": "_stratum", "rule": "_rule"})
    same = bins["stratum"].eqNullSafe(most["_stratum"]) & (bins["rule"] == most["_rule"])
    cutoffs = bins.join(most, same).where("lost > most and most >= 0").groupBy("stratum", "rule").agg(F.max("value").alias("cutoff"))
    return cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Measure every text and say whether it is kept.

    ``docs`` has ``doc_id``, ``text`` and the column that ``stratum`` names; ``labels`` has
    ``doc_id`` and ``quality``, 1 for good. Other columns are ignored. One row per input
    row: ``doc_id``, ``stratum``, the counts of ``text_measures``, ``base_failed`` (under 50
    words, or over half of them in repeated runs), ``broken_rules`` and ``kept``. With
    probability ``1 - error``, the rules together reject at most the share ``max_loss`` of
    the good documents of each stratum. A stratum with too few labels to prove that has
    no cutoffs. Null is a stratum of its own, and a document with several labels counts as
    good if all say so.
    """
    measures = keep(text_measures(docs.withColumn("stratum", F.col(stratum)), "doc_id", "stratum"))
    cutoffs = safe_cutoffs(measures, labels, max_loss, error).withColumnRenamed("stratum", "_stratum")
    judged = measures.join(cutoffs, measures["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    broken = F.transform(F.filter(_shares(), lambda x: x["value"] > F.col("cutoffs")[x["rule"]]), lambda x: x["rule"])
    judged = judged.withColumns({
        "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
        "broken_rules": F.coalesce(broken, F.array().cast("array<string>")),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("_stratum", "cutoffs")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged. Rows without an id stay."""
    rejected = judge_quality(docs, labels).where("not kept").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")
