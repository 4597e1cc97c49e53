"""The most frequent words of a corpus, gathered in a bounded list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.store import Store


def letter_words(docs: DataFrame) -> DataFrame:
    """One row (word) per run of letters of every whole text, lower-cased."""
    return docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")


def most_frequent(store: Store, words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the most frequent words (word), counted over all rows of ``words``.

    Counts are sorted into levels an eighth of an octave apart, and whole
    levels are taken from the top while they fit. So the driver only sees a
    few hundred level sizes, however many tasks and words there are. Words
    seen once are never taken.
    """
    counts = store.save(words.groupBy("word").count().where("count > 1"), "word-counts")
    counts = counts.withColumn("level", F.floor(8 * F.log2("count")))
    taken, lowest = 0, None
    for row in sorted(counts.groupBy("level").agg(F.count("*").alias("size")).collect(), key=lambda r: -r.level):
        taken += row["size"]
        if taken > most:
            break
        lowest = row.level
    return counts.where(F.col("level") >= F.lit(lowest)).select("word")
