"""Spelling variants: frequent words one edit apart, each led to the form that is written most.

The vocabulary is read as an automaton. Composed with a transducer that makes
exactly one edit, and with the automaton again, it accepts the pairs of words
one edit apart. The composition is cut into small ones: a word's letters are
split into a few windows, and an edit lies in one of them, so both words share
all letters around it. Every such surrounding is a state to start from, with
the windows found there as its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.store import Store, slices

RUN = "[A-Za-zÀ-ÿ]+"
SHORTEST = 6
FEWEST = 5
# A form is written at least so many times as often as its variant.
LEAD = 5
# Letters in a window, and the most windows of a word; longer words have wider windows.
WINDOW = 3
MOST_WINDOWS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class State:
    __slots__ = ("final", "arcs")

    def __init__(self, final: bool, arcs: dict[str, State]):
        self.final, self.arcs = final, arcs


def acceptor(words: list[str]) -> State:
    """Start of the smallest automaton that accepts exactly ``words``: states with the same continuations are one."""
    known: dict[tuple, State] = {}

    def settle(final: bool, arcs: dict[str, State]) -> State:
        return known.setdefault((final, *((a, id(s)) for a, s in arcs.items())), State(final, arcs))

    # The path of the last word, one (final, arcs) per letter; a state is settled once no later word can change it.
    path: list[list] = [[False, {}]]
    last = ""
    for word in [*sorted(set(words)), None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
        while len(path) > shared + 1:
            final, arcs = path.pop()
            path[-1][1][last[len(path) - 1]] = settle(final, arcs)
        if word is not None:
            path.extend([False, {}] for _ in word[shared:])
            path[-1][0] = True
            last = word
    return State(*path[0])


def _text(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def one_edit_pairs(start: State, at_end: bool = True) -> Iterator[tuple[str, str]]:
    """Accepted pairs that differ by one replaced letter, or where the second has one letter more.

    This walks the composition of the automaton, the one-edit transducer and
    the automaton again. An added letter stands where the two first differ,
    so every pair comes once; pairs where it ends the word only ``at_end``.
    """
    # Two states, whether the edit is made, and the letters read on both sides.
    todo = [(start, start, False, None, None)]
    while todo:
        one, two, edited, x, y = todo.pop()
        if edited:
            if one.final and two.final:
                yield _text(x), _text(y)
            todo.extend((s, two.arcs[a], True, (x, a), (y, a)) for a, s in one.arcs.items() if a in two.arcs)
            continue
        for a, s in one.arcs.items():
            longer = (x, a)
            todo.append((s, s, False, longer, longer))
            todo.extend((s, t, True, longer, (x, b)) for b, t in one.arcs.items() if a < b)
            if at_end and one.final and s.final:
                yield _text(x), _text(longer)
            todo.extend((t, s.arcs[b], True, (x, b), (longer, b)) for b, t in one.arcs.items() if b != a and b in s.arcs)


def word_runs(docs: DataFrame) -> DataFrame:
    """One row (doc_id, run) per run of Latin letters of every whole text; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))


def count_words(runs: DataFrame) -> DataFrame:
    """word and n of the runs with enough letters that occur often enough; only A to Z are lower-cased."""
    words = runs.select(F.translate("run", _UPPER, _LOWER).alias("word")).where(F.char_length("word") >= SHORTEST)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)


def _windows(words: DataFrame) -> DataFrame:
    """Every word's windows: as itself, and as the longer word of a pair, whose window has a letter more.

    Returns size (letters of the shorter word), window (its number), last
    (whether it is the final one), around (the letters outside), before (how
    many of them come first), letters and n.
    """
    roles = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("more"))
    roles = roles.withColumn("size", F.char_length("word") - F.col("more")).where(F.col("size") >= SHORTEST)
    count = F.least(F.lit(MOST_WINDOWS), F.floor(F.col("size") / WINDOW)).cast("int")
    each = roles.withColumn("count", count).withColumn("window", F.explode(F.expr("sequence(0, count - 1)")))
    each = each.withColumn("before", F.expr("int(window * size div count)"))
    each = each.withColumn("width", F.expr("int((window + 1) * size div count) - before + more"))
    return each.select(
        "size",
        "window",
        (F.col("window") == F.col("count") - 1).alias("last"),
        F.expr("concat(substring(word, 1, before), substring(word, before + width + 1, size))").alias("around"),
        "before",
        F.expr("substring(word, before + 1, width)").alias("letters"),
        "more",
        "n",
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            out: tuple[list, ...] = ([], [], [])
            for row in part.to_pylist():
                counts = {w["letters"]: w["n"] for w in row["words"]}
                width = min(map(len, counts))
                head, tail = row["around"][: row["before"]], row["around"][row["before"] :]
                for x, y in one_edit_pairs(acceptor(list(counts)), row["last"]):
                    if len(x) == width:
                        one, two = head + x + tail, head + y + tail
                        for column, values in zip(out, ((one, two), (two, one), (counts[y], counts[x]))):
                            column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Both directions (word, near, near_n) of all pairs of ``words`` (word, n) exactly one edit apart."""
    together = _windows(words).groupBy("size", "window", "last", "around", "before")
    # A surrounding without a word of the shorter length holds no pair of its own.
    states = together.agg(F.collect_list(F.struct("letters", "n")).alias("words"), F.min("more").alias("more"))
    states = states.where((F.size("words") > 1) & (F.col("more") == 0))
    return states.select("last", "around", "before", "words").mapInArrow(_pairs, "word string, near string, near_n long")


def group_variants(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Lead every frequent word to its most frequent spelling.

    ``runs`` has one row per occurrence in column run. Words are the runs of
    at least 6 letters, A to Z lower-cased, that occur at least 5 times. Two
    are near if one inserted, deleted or replaced letter turns one into the
    other. A word's form is its most frequent near word (ties: the first in
    code-point order), if that is written at least 5 times as often.

    Returns word, form, root (where following forms ends; the word itself
    without one), n, n_near and form_n. Null runs count for nothing.
    """
    store = Store(spark, "spelling")
    words = store.save(count_words(runs), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("low"), "near")).alias("most"))
    known = words.join(near, "word", "left")
    leads = F.coalesce(-F.col("most.low") >= LEAD * F.col("n"), F.lit(False))
    forms = known.select(
        "word",
        F.when(leads, F.col("most.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("most.low")).alias("form_n"),
    )
    forms = store.save(forms, "forms")
    return forms.join(_roots(store, forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(store: Store, forms: DataFrame) -> DataFrame:
    """word and root of the words that have a form.

    Each step doubles how far the links reach. Counts grow at least fivefold
    along a link, so a chain has under 28 links and five steps suffice.
    """
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        stepped = store.save(stepped, "roots")
        links = stepped.select("word", "root")
        if not stepped.where("moved").take(1):
            return links
