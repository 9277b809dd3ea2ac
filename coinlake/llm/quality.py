"""Quality rules whose cutoffs are learned from labelled documents with a bounded rate of false rejection.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.batches import checkpointed, small_side

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Shares that the rules limit, as the measures to divide; a document with a larger share than the cutoff goes.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "shouts": ("n_shouts", "n_words"),
}

#: Cutoffs that are tried: this many equal steps from 0 to 1.
STEPS = 50


def _shares() -> dict[str, Column]:
    return {name: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) for name, (part, whole) in RULES.items()}


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of these ASCII characters is in the text."""
    return sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters)


def text_measures(documents: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add counts over each whole text; a null text has none of anything.

    `n_repeat_words` counts the words in three-word windows found twice or more in the text, and
    `n_dup_lines` the lines with a word that are equal to an earlier line.
    """
    columns = list(documents.columns if carry is None else carry)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spaced = text
    for space in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    counted = (documents.select(*columns, F.array_remove(F.split(spaced, " "), "").alias("__words"),
                                F.filter(F.split(text, "\n", -1), lambda line: F.ltrim(line, F.lit(WHITE_SPACE)) != "").alias("__lines"))
               .withColumn("__letters", F.array_join("__words", ""))
               .select(*columns,
                       F.size("__words").cast("long").alias("n_words"),
                       F.length("__letters").cast("long").alias("word_chars"),
                       _occurrences(F.col("__letters"), SYMBOLS).cast("long").alias("n_symbols"),
                       F.size("__lines").cast("long").alias("n_lines"),
                       (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
                       _occurrences(F.col("__letters"), "!").cast("long").alias("n_shouts"),
                       "__words"))
    return _with_repeat_words(counted)


def _with_repeat_words(counted: DataFrame) -> DataFrame:
    """Turn `__words` into `n_repeat_words`.

    Most texts repeat no window of three words, which a look at the distinct hashes shows. In the
    others a 64-bit mask of the repeated hashes picks out the few windows that can be among them, and
    only these are sorted together with their places.
    """
    size = F.size("__words")
    windows = F.transform(F.slice("__words", 1, F.greatest(size - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("__words", i + 1), F.get("__words", i + 2)))
    counted = (counted.withColumn("__windows", windows)
               .withColumn("__sorted", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array("__windows"))))
    following = F.slice("__sorted", 2, F.size("__sorted"))

    def bit(hashed: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))

    mask = F.aggregate(F.filter(F.zip_with("__sorted", following, lambda a, b: F.when(a == b, a)), lambda a: a.isNotNull()),
                       F.lit(0).cast("long"), lambda bits, hashed: bits.bitwiseOR(bit(hashed)))
    counted = counted.withColumn("__mask", F.when(F.col("__sorted").isNotNull(), mask))
    # The mask is named twice, so that Spark computes it once and not again for each window.
    likely = F.when(F.col("__mask").isNotNull(), F.filter(
        F.transform("__windows", lambda hashed, i: F.when(bit(hashed).bitwiseAND(F.col("__mask")) != 0, F.struct(hashed.alias("hash"), i.alias("at")))),
        lambda window: window.isNotNull()))
    counted = counted.withColumn("__likely", F.sort_array(likely))
    neighbours = F.zip_with("__likely", F.slice("__likely", 2, F.size("__likely")),
                            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(F.filter(neighbours, lambda x: x.isNotNull()))),
                                    lambda at: F.array(at, at + 1, at + 2)))
    return (counted.withColumn("n_repeat_words", F.coalesce(F.when(F.col("__likely").isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)).cast("long"))
            .drop("__words", "__windows", "__sorted", "__mask", "__likely"))


def at_most_probability(count: Column, trials: Column, rate: float) -> Column:
    """Exact probability that `trials` events of probability `rate` happen `count` times or fewer."""
    odds = rate / (1 - rate)
    start = F.struct((trials * F.log(F.lit(1 - rate))).alias("log"), F.exp(trials * F.log(F.lit(1 - rate))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((trials - i + 1) / i * F.lit(odds))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda state: state["sum"])


def _tightening_order(profiles: DataFrame, strata: DataFrame) -> DataFrame:
    """In which order each stratum's cutoffs are lowered: (stratum, `rule`, `step`, `place`).

    Next comes what catches the most bad documents for each good one, looking ahead over any number
    of steps. How many good ones go is estimated from unlabelled documents. Only the number of
    labelled good documents is used, so that their measures can test the order afterwards. Steps
    beyond which nothing bad is left are not in it.
    """
    counts = (profiles.where("good is null or not good").select("stratum", "good", "n", F.posexplode("steps").alias("rule", "step"))
              .groupBy("stratum", "rule", "step")
              .agg(F.sum(F.when(F.col("good").isNull(), F.col("n")).otherwise(0)).alias("other"),
                   F.sum(F.when(F.col("good").isNull(), 0).otherwise(F.col("n"))).alias("bad")))
    steps = (strata.select("stratum", "trials", F.explode(F.sequence(F.lit(0), F.lit(len(RULES) - 1))).alias("rule"))
             .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STEPS).cast("long")))))
    pair = Window.partitionBy("stratum", "rule")
    looser, tighter = pair.orderBy(F.desc("step")), pair.orderBy("step")
    above = looser.rowsBetween(Window.unboundedPreceding, -1)
    caught = steps.join(counts, ["stratum", "rule", "step"], "left").fillna(0, ["other", "bad"])
    # Unlabelled documents for each labelled one, and so unlabelled bad ones for each labelled bad one.
    caught = caught.withColumn("ratio", F.sum("other").over(pair) / (F.col("trials") + F.sum("bad").over(pair)))
    for name in ("other", "bad"):
        caught = caught.withColumn(name, F.coalesce(F.sum(name).over(above), F.lit(0)))
    ahead = (caught.withColumn("ahead", F.collect_list(F.struct("other", "bad")).over(tighter))
             .withColumn("other", F.lag("other").over(looser)).withColumn("bad", F.lag("bad").over(looser)).where("bad is not null"))

    def worth(to: Column) -> Column:
        bad, other = to["bad"] - F.col("bad"), to["other"] - F.col("other")
        return bad / (1 + F.greatest(other - bad * F.col("ratio"), F.lit(0)))

    gain = F.array_max(F.transform("ahead", worth))
    return (ahead.withColumn("gain", gain).withColumn("gain", F.min("gain").over(looser)).where("gain > 0")
            .select("stratum", "rule", "step", F.row_number().over(
                Window.partitionBy("stratum").orderBy(F.desc("gain"), F.desc("step"), "rule")).alias("place")))


def learn_cutoffs(documents: DataFrame, stratum_col: str, good_col: str, limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Return (stratum, `cutoffs`), a map from each usable rule to its cutoff.

    With probability 1 - `risk` or more, in no stratum do the cutoffs together reject more than
    `limit` of good documents. A document is good, bad or, if null, unlabelled. Whole sets of cutoffs
    are tested, each a step tighter than the one before, in an order that doesn't depend on the good
    documents. The first failure ends the series, which needs no further correction, so the risk is
    divided among strata only (Bonferroni), and only among those with enough good documents to prove
    anything. Of the sets that pass, the one that best separates bad from good is used. Other strata,
    and those with nothing bad to reject, get no cutoff.
    """
    # A document goes at every cutoff below its share.
    steps = F.array(*[F.least(F.ceil(share * STEPS), F.lit(STEPS)).cast("long") for share in _shares().values()])
    profiles = checkpointed(documents.select(F.col(stratum_col).alias("stratum"), F.col(good_col).alias("good"), steps.alias("steps"))
                            .groupBy("stratum", "good", "steps").agg(F.count("*").alias("n")))
    strata = checkpointed(profiles.where("good").groupBy("stratum").agg(F.sum("n").alias("trials"))
                          .where(F.col("trials") >= math.log(risk) / math.log(1 - limit)))
    order = checkpointed(_tightening_order(profiles, strata))

    # A document is lost at the first place where one of its shares is above the cutoff.
    lost = (profiles.where("good is not null").select("*", F.posexplode("steps").alias("rule", "above"))
            .withColumn("step", F.col("above") - 1).join(order, ["stratum", "rule", "step"])
            .groupBy("stratum", "good", "steps", "n").agg(F.min("place").alias("place"))
            .groupBy("stratum", "place").agg(F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("lost"),
                                             F.sum(F.when(F.col("good"), 0).otherwise(F.col("n"))).alias("caught")))
    series = Window.partitionBy("stratum").orderBy("place")
    tested = (order.join(strata, "stratum").join(lost, ["stratum", "place"], "left").fillna(0, ["lost", "caught"])
              .withColumn("lost", F.sum("lost").over(series)).withColumn("caught", F.sum("caught").over(series)))
    proven = F.when(F.col("lost") <= F.col("trials") * limit,
                    at_most_probability(F.col("lost"), F.col("trials"), limit) <= F.lit(risk / max(strata.count(), 1))).otherwise(False)
    worth = F.col("caught") - 10 * F.col("lost")
    best = (tested.withColumn("proven", F.min(proven).over(series)).where(F.col("proven") & (worth > 0))
            .groupBy("stratum").agg(F.max_by("place", F.struct(worth, -F.col("place"))).alias("last")))
    name = F.element_at(F.array(*map(F.lit, RULES)), F.col("rule") + 1)
    return (order.join(best, "stratum").where("place <= last").groupBy("stratum", name.alias("rule")).agg(F.min("step").alias("step"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", F.col("step") / STEPS))).alias("cutoffs")))


def judge(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          label_col: str = "quality", limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Return ids, text measures, `base_failed` and `kept`.

    The base rules reject texts of under 50 words and those whose repeated words are over half. The
    others must pass their stratum's learned cutoffs. Labels are 1 for good and 0 for bad; a document
    with several labels is good if all say so, and null labels teach nothing. A null stratum is one of
    its own.
    """
    measured = text_measures(documents.withColumn("__stratum", F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))),
                             text_col, [id_col, "__stratum"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = checkpointed(measured.withColumn("base_failed", failed))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg((F.min(label_col) == 1).alias("__good"))
    cutoffs = checkpointed(learn_cutoffs(measured.where(~failed).join(known, id_col, "left"), "__stratum", "__good", limit, risk))
    passed = F.lit(True)
    for name, share in _shares().items():
        passed = passed & F.coalesce(share <= F.col("cutoffs")[name], F.lit(True))
    return (measured.join(small_side(cutoffs), F.col("__stratum") == F.col("stratum"), "left")
            .withColumn("kept", ~F.col("base_failed") & passed).drop("__stratum", "stratum", "cutoffs"))
