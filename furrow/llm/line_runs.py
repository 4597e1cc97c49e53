"""Removal of repeated runs of lines, by prefix doubling over line ids.

Each document is a sequence of line ids. Suffixes that share their first p
lines form one interval of the suffix array, and carry one rank; ranks keep
the lexicographic order. Rank pairs give the ranks for 2p lines, and suffixes
that nothing else starts like drop out on the way. A run of m lines is named
by two overlapping ranks, so equal names mean equal runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.mixing import word_count
from furrow.llm.store import Store, without_clashes

# A repeated run goes from this many words on; shorter ones repeat by chance.
MIN_WORDS = 5
_LINES_PER_DOC = 1 << 31
# Stands for a missing doc_id.
_NO_ID = -(1 << 63)


def _document_key() -> list[Column]:
    """What tells documents apart: the id and a hash of the text."""
    return [F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("print")]


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that has words: doc, print, k (its number among them), at (its line number), line (its id), words.

    Words are only counted up to ``min_words``.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), x.alias("x"))),
        lambda r: r["x"].rlike(r"[^\x20\x09-\x0D]"),
    )
    rows = docs.select(*_document_key(), F.posexplode(lines).alias("k", "r"))
    x = F.col("r.x")
    enough = x.rlike(rf"\A[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{min_words - 1}}}[^\x20\x09-\x0D]")
    words = F.when(enough, min_words).otherwise(word_count(x))
    return rows.select("doc", "print", "k", "r.at", F.xxhash64(x).alias("line"), words.alias("words"))


def _rank(rows: DataFrame, name: list[str], store: Store) -> DataFrame:
    """Replace the columns ``name`` by their rank; rows whose name occurs once drop out."""
    groups = rows.groupBy(*name).agg(F.count("*").alias("n")).where("n > 1").orderBy(*name)
    ranks = store.save(groups.select(*name, F.monotonically_increasing_id().alias("rank")), "ranks")
    return store.save(rows.join(ranks, name).drop(*name), "suffixes")


def _minimal_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words from each line on, and up to each line.

    Every longer run is a union of such runs, so they decide all of them.
    Lines with enough words are runs of their own and need no neighbours.
    """
    alone = lines.where(F.col("words") >= min_words).select("doc", "print", "k", "at", F.lit(1).alias("m"), F.col("at").alias("last"))
    short = lines.where(F.col("words") < min_words)
    near = short.select("doc", "print", F.explode(F.sequence(F.col("k") - min_words + 1, F.col("k") + min_words - 1)).alias("k")).distinct()
    around = lines.join(near, ["doc", "print", "k"]).groupBy("doc", "print").agg(
        F.sort_array(F.collect_list(F.struct("k", "at", "words"))).alias("a")
    )
    item = lambda i: F.get("a", i)

    def total(i: Column, m: int) -> Column:
        """Words of m lines from the i-th on; null when they do not follow each other."""
        words = reduce(lambda x, y: x + y, [item(i + j)["words"] for j in range(m)])
        return F.when(item(i + m - 1)["k"] == item(i)["k"] + (m - 1), words)

    def run(i: Column) -> Column:
        """Runs from the i-th line: the shortest with enough words, and longer ones that are shortest seen from their end."""
        fits = [
            F.when((total(i, m) >= min_words) & ((total(i, m - 1) < min_words) | (total(i + 1, m - 1) < min_words)), F.lit(m))
            for m in range(2, min_words + 1)
        ]
        return F.transform(
            F.array_compact(F.array(*fits)),
            lambda m: F.struct(item(i)["k"].alias("k"), item(i)["at"].alias("at"), m.alias("m"), item(i + m - 1)["at"].alias("last")),
        )

    runs = F.flatten(F.transform(F.sequence(F.lit(0), F.size("a") - 1), run))
    return alone.union(around.select("doc", "print", F.explode(runs).alias("r")).select("doc", "print", "r.*"))


def later_copies(docs: DataFrame, store: Store, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, print, at, last): line ranges that repeat a run of ``min_words`` words or more from further up.

    Documents are in the order of doc_id, those without one last.
    """
    lines = store.save(line_table(docs, min_words), "lines")
    runs = store.save(_minimal_runs(lines, min_words), "runs")
    suffixes = _rank(lines.select("doc", "print", "k", "line"), ["line"], store)
    found, depth = [], 1
    while True:
        here = suffixes.select("doc", "print", "k", F.col("rank").alias("r1"))
        for m in range(depth, min(2 * depth, min_words + 1)):
            there = suffixes.select("doc", "print", (F.col("k") - (m - depth)).alias("k"), F.col("rank").alias("r2"))
            named = runs.where(F.col("m") == m).join(here, ["doc", "print", "k"])
            found.append(named.withColumn("r2", F.col("r1")) if m == depth else named.join(there, ["doc", "print", "k"]))
        if 2 * depth > min_words:
            break
        after = suffixes.select("doc", "print", (F.col("k") - depth).alias("k"), F.col("rank").alias("r2"))
        suffixes = _rank(here.join(after, ["doc", "print", "k"]), ["r1", "r2"], store)
        depth *= 2
    order = F.when(F.col("doc") != _NO_ID, F.col("doc").cast("decimal(20,0)")).otherwise(F.lit(str(1 << 63)).cast("decimal(20,0)"))
    place = (order * _LINES_PER_DOC + F.col("at")).cast("decimal(38,0)")
    named = store.save(reduce(DataFrame.union, found).withColumn("place", place), "named")
    first = named.groupBy("m", "r1", "r2").agg(F.min("place").alias("first"))
    return named.join(first, ["m", "r1", "r2"]).where("place > first").select("doc", "print", "at", "last")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of text, and n_removed, the lines taken out.

    A column of ``docs`` named n_removed is replaced. See ``_cleaned`` for
    what counts as a repeated run.
    """
    docs = docs.drop("n_removed")
    return _cleaned(spark, docs, min_words).toDF(*docs.columns, "n_removed")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated line runs, and without the rows that held nothing else."""
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _cleaned(spark, docs, min_words).where((F.col("n_removed") == 0) | left).drop("n_removed").toDF(*docs.columns)


def _cleaned(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` under names that cannot clash, with text cleaned, and n_removed, the lines taken out.

    A run is one or more lines that follow each other, blank lines aside, and
    hold at least ``min_words`` words in all. Its first copy stays: the one in
    the document with the least doc_id, or the highest in that document. Runs
    are judged on the input. A text without a repeated run is returned as it
    is, null and empty ones too. Rows that repeat an id are versions of one
    document: a line at the same place in both is no copy. n_chars, where
    there is such a column, is counted again for changed texts.
    """
    store = Store(spark, "line-runs")
    ranges = later_copies(docs.select("doc_id", "text"), store, min_words)
    gone = ranges.groupBy("doc", "print").agg(F.flatten(F.collect_set(F.sequence("at", "last"))).alias("gone"))
    rows = without_clashes(docs, ("doc_id", "text", "n_chars"))
    joined = rows.select("*", *_document_key()).join(gone, ["doc", "print"], "left")
    changed = F.col("gone").isNotNull()
    joined = joined.withColumn("lines", F.when(changed, F.split("text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    rest = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    columns = {c: F.col(c) for c in rows.columns}
    columns["text"] = F.when(changed, rest).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(rest)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    removed = F.when(changed, F.size(F.array_distinct("gone"))).otherwise(0)
    return joined.select(*[v.alias(c) for c, v in columns.items()], removed.alias("n_removed"))
