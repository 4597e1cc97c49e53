"""Mixing sources to target token totals by entropy balancing, with rates rounded into whole copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm.store import Store, without_clashes

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 40
# Documents rounded together; a larger source is dealt into more groups.
GROUP_DOCS = 400


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    parts = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
    return (parts - text.rlike(r"\A([\x20\x09-\x0D]|\z)").cast("int") - text.rlike(r"[\x20\x09-\x0D]\z").cast("int")).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    The sources in code point order, null last, weigh 5, 2, 1, repeating, and
    share 150% of all words. No target passes twice its source's size: the
    excess goes to the others by weight until none does. That level is found
    at once: in the order of size per weight, a source is capped when the
    level that the sources from it on would share lies above its own cap.
    """
    index = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sources.withColumn("w", F.get(weights, (index % len(WEIGHTS)).cast("int"))).withColumn(
        "most", MOST_COPIES * F.col("source_size").cast("double")
    )
    order = Window.orderBy(F.col("most") / F.col("w"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (TOTAL_SHARE * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("w").over(everyone) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    )
    levelled = weighed.withColumn("level", level).withColumn("capped", F.col("level") * F.col("w") >= F.col("most"))
    # The first source under its cap sets the level for all that follow.
    final = F.min(F.when(~F.col("capped"), F.struct((F.col("most") / F.col("w")).alias("o"), "source", "level"))).over(everyone)
    open_target = F.least("most", final["level"] * F.col("w"))
    return levelled.withColumn("target", F.coalesce(F.when(F.col("capped"), F.col("most")), open_target, F.col("most"))).select(
        "source", "source_size", "documents", "target"
    )


def balance(targets: DataFrame) -> DataFrame:
    """Add ``rate``, the tilted weight of a source's documents, to the rows of ``source_targets``.

    Among all document rates that meet the sources' word totals, entropy
    balancing takes those nearest to 1 by relative entropy, counted per word.
    They are exp(m) with one multiplier m per source, found by Newton steps on
    the convex dual: size * exp(m) - target * m. The corpus enters only
    through the word totals, so a step touches one row per source.
    """
    step = lambda m: m - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - F.col("target") / F.col("source_size") * F.exp(-m)))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: step(m))
    return targets.withColumn("rate", F.when(F.col("source_size") > 0, F.exp(steps)).otherwise(0.0))


def _round_group(rows: Column, rate: Column) -> Column:
    """Copies of each document of a group, largest first.

    Each takes the whole number next to the rate, below or above, that keeps
    the group's total nearest to its share; the small documents at the end
    even out what the large ones leave.
    """

    def add(state: Column, row: Column) -> Column:
        wanted = state["gap"] + rate * row["size"]
        low, high = F.floor(rate + 1e-9), F.least(F.lit(MOST_COPIES), F.ceil(rate - 1e-9))
        copies = F.when(F.abs(wanted - high * row["size"]) < F.abs(wanted - low * row["size"]), high).otherwise(low).cast("int")
        return F.struct((wanted - copies * row["size"]).alias("gap"), F.concat(state["out"], F.array(copies)).alias("out"))

    start = F.struct(F.lit(0.0).alias("gap"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(rows, start, add)["out"]


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns one row per input row:
    doc_id, source, size (words), source_size, target (words of its source),
    copies (0 to 2) and taken (copies * size). A text without words has size
    0 and takes nothing. Rows that repeat an id are separate documents of the
    mix. Reruns agree: documents are grouped and ordered by their id and size.
    """
    store = Store(spark, "mixing")
    sized = store.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    rates = store.save(balance(source_targets(sources)), "rates").withColumnRenamed("source", "of")
    dealt = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    slot = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / GROUP_DOCS))
    keys = ["source", "slot", "source_size", "target", "rate"]
    grouped = dealt.withColumn("slot", slot).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("rows")
    )
    rounded = grouped.withColumn("copies", _round_group(F.col("rows"), F.col("rate")))
    each = rounded.select("source", "source_size", "target", F.explode(F.arrays_zip("rows", "copies")).alias("r"))
    return each.select(
        F.col("r.rows.doc_id").alias("doc_id"),
        "source",
        F.col("r.rows.size").alias("size"),
        "source_size",
        "target",
        F.col("r.copies").alias("copies"),
        (F.col("r.copies") * F.col("r.rows.size")).alias("taken"),
    )


def take_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, and the same columns.

    Documents without words stay once: they weigh nothing in any target. Rows
    that repeat an id, size and source are taken alike.
    """
    keys = ["doc_id", "size", "source"]
    taken = mix_sources(spark, docs).groupBy(*keys).agg(F.max("copies").alias("copies")).toDF("id", "size", "of", "copies")
    rows = without_clashes(docs, ("doc_id", "text", "source"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (word_count(F.col("text")) == F.col("size"))
    joined = rows.join(taken, same & F.col("source").eqNullSafe(F.col("of")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))
    return joined.select(*rows.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias("n")).drop("n").toDF(*docs.columns)
