"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate links."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm.components import connected_components
from furrow.llm.shingles import mix, shingle_set
from furrow.llm.store import Store, map_columns, slices, without_clashes

BINS = 128
BAND_ROWS = 4
# Bits of a set's parity sketch.
PARITY_BITS = 2048
SIMILARITY_PCT = 75
# Members compared with a centre in one group; a centre with more members gets several groups.
STAR_CHUNK = 64

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_EDGES = np.arange(BINS, dtype=np.uint64) << _BIN_SHIFT
# Where an empty bin looks for a value: each bin tries all bins in a fixed random order of its own.
_PROBES = np.stack([np.random.default_rng(1000 + i).permutation(BINS) for i in range(BINS)])
_BAND_STEPS = np.random.default_rng(7).integers(1, 1 << 63, (BINS // BAND_ROWS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)

_SIGNATURE = "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>, sketch array<long>, parity array<long>"


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of a non-empty sorted shingle set, one per band, and a sketch with 4 bits of every bin.

    The hash space is cut into bins and each keeps its least value. An empty
    bin copies the first filled bin of its own random order, so that two sets
    agree in a copied bin exactly as often as their similarity says.
    """
    first = np.searchsorted(shingles, _EDGES)
    ends = np.append(first[1:], len(shingles))
    filled = first < ends
    values = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        probes = _PROBES[empty]
        source = probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]
        values[empty] = values[source]
    values = mix(values)
    bits = (values & np.uint64(15)).astype(np.uint8)
    sketch = (bits[::2] | bits[1::2] << 4).view(np.int64)
    keys = mix((values.reshape(-1, BAND_ROWS) * _BAND_STEPS).sum(axis=1, dtype=np.uint64))
    return keys.view(np.int64), sketch


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each place of ``PARITY_BITS``, whether an odd number of shingles falls there.

    Common shingles cancel out between two sketches, so these differ in no
    more bits than the sets differ in shingles.
    """
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(cols: dict) -> dict:
    counts, prints, bands, parities = [], [], [], []
    for text in cols["text"].to_pylist():
        s = shingle_set(text)
        counts.append(len(s))
        prints.append(np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64))
        bands.append(band_keys(s) if len(s) else (None, None))
        parities.append(parity(s))
    f = np.stack(prints)
    return {
        "doc_id": cols["doc_id"],
        "n_shingles": pa.array(counts, pa.int64()),
        "f1": f[:, 0],
        "f2": f[:, 1],
        "bands": pa.array([b for b, _ in bands], pa.list_(pa.int64())),
        "sketch": pa.array([k for _, k in bands], pa.list_(pa.int64())),
        "parity": pa.array(parities, pa.list_(pa.int64())),
    }


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group with the centre's own text first; yields the links that hold."""
    centre, base = None, None
    for batch in batches:
        us, vs = [], []
        for c, k, member, text in zip(*(batch.column(n).to_pylist() for n in ("centre", "chunk", "member", "text"))):
            s = shingle_set(text)
            if member is None:
                centre, base = (c, k), s
                continue
            if centre != (c, k):
                continue
            common = len(np.intersect1d(base, s, assume_unique=True))
            if 100 * common >= SIMILARITY_PCT * (len(base) + len(s) - common):
                us.append(member)
                vs.append(c)
        yield pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], names=["u", "v"])


def confirm_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the (centre, member) pairs whose full shingle sets are similar enough.

    The centre's text is sent once for up to ``STAR_CHUNK`` members, so a
    centre with very many members is spread over many groups.
    """
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count("*") / STAR_CHUNK).alias("chunks"))
    dealt = pairs.join(sizes, "centre").select("centre", "member", F.pmod(F.xxhash64("member"), "chunks").alias("chunk"))
    members = dealt.join(texts, F.col("member") == F.col("doc_id")).select("centre", "chunk", "member", "text")
    heads = dealt.select("centre", "chunk").distinct()
    centres = heads.join(texts, F.col("centre") == F.col("doc_id")).select(
        "centre", "chunk", F.lit(None).cast("long").alias("member"), "text"
    )
    together = members.union(centres).repartition("centre", "chunk")
    return together.sortWithinPartitions("centre", "chunk", "member").mapInArrow(_confirm, "u long, v long")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group the documents whose word shingle sets have a similarity of at least 0.75.

    ``docs`` has doc_id long and text string; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles, component_id (least
    doc_id reachable over links) and kept (doc_id = component_id).

    Equal sets are collapsed first, so copies cost nothing later. The other
    sets meet in band buckets. Each bucket links its members to one centre.
    Where a bucket still holds several components afterwards, members that
    cannot have a link in it leave, and the others try 1, 32, 1024, ... further
    centres, until all their pairs are compared or joined. So no link found
    by a bucket is lost, and no group is expanded into all pairs.

    Texts without words have an empty set, link with nothing and are kept. A
    row without doc_id is kept and has no component. Rows that repeat an id
    take the component of their own text.
    """
    store = Store(spark, "near-duplicates")
    signed = store.save(map_columns(docs.select("doc_id", "text"), _signatures, _SIGNATURE), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = store.save(
        usable.groupBy("f1", "f2").agg(
            F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), *[F.first(c).alias(c) for c in ("bands", "sketch", "parity")]
        ),
        "sets",
    )
    keys = sets.select("rep", "n", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).where("centre != last")
    members = store.save(keys.join(shared.drop("last"), "bucket"), "members")

    ids = members.select("rep").distinct()
    texts = store.save(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("rep"), "left_semi"), "texts")
    pairs = members.where("rep != centre").select("centre", F.col("rep").alias("member")).distinct()
    links = store.save(confirm_links(pairs, texts), "confirmed")
    groups = store.save(connected_components(links, store), "groups")
    open_rows = store.save(_linkable(_still_mixed(members.drop("centre"), groups, 1), texts, sets), "linkable")
    tried, more = 0, 1
    while True:
        open_rows = store.save(_still_mixed(open_rows, groups, tried), "open")
        if open_rows.isEmpty():
            break
        found = store.save(confirm_links(_next_pairs(open_rows, tried, more), texts), "confirmed")
        if not found.isEmpty():
            links = links.union(found)
            groups = store.save(connected_components(links, store), "groups")
        tried, more = tried + more, 32 * more

    by_set = sets.join(groups, F.col("rep") == F.col("node"), "left").select(
        "f1", "f2", F.coalesce("component", "rep").alias("component_id")
    )
    grouped = usable.join(by_set, ["f1", "f2"]).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _still_mixed(rows: DataFrame, groups: DataFrame, tried: int) -> DataFrame:
    """Members of the buckets that hold several components and more than ``tried`` + 1 members."""
    now = rows.drop("group").join(groups, F.col("rep") == F.col("node"), "left")
    now = now.select(*[c for c in rows.columns if c != "group"], F.coalesce("component", "rep").alias("group"))
    mixed = now.groupBy("bucket").agg(F.min("group").alias("g1"), F.max("group").alias("g2"), F.count("*").alias("size"))
    return now.join(mixed.where(F.expr(f"g1 != g2 and size > {tried} + 1")).select("bucket"), "bucket")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each text."""
    for batch in batches:
        for part in slices(batch):
            sets = [shingle_set(t) for t in part.column("text").to_pylist()]
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], names=["doc", "shingle"])


def _reaches(common: Column, n: Column, other: Column) -> Column:
    """Whether sets of sizes ``n`` and ``other`` are similar enough if they have ``common`` shingles in common."""
    return common * (100 + SIMILARITY_PCT) >= (n + other) * SIMILARITY_PCT


def _linkable(rows: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows that can have further links in their bucket, with sketches, ``shared`` and their place among its centres.

    A shingle that no other open text has is in no intersection. So a text
    with many of its own, as a much changed copy or one that merely quotes a
    common passage has, links with nothing and needs no comparison. Texts
    with the smallest share of their own lie in the middle of their group
    and are the first centres.
    """
    open_texts = texts.join(rows.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    shingles = open_texts.mapInArrow(_spread, "doc long, shingle long")
    alone = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("doc").alias("doc")).where("texts = 1")
    own = alone.groupBy("doc").agg(F.count("*").alias("own"))
    known = rows.join(own, F.col("rep") == F.col("doc"), "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0)))
    bucket = Window.partitionBy("bucket")
    partner = F.greatest(F.min("n").over(bucket), F.col("n") * SIMILARITY_PCT / 100)
    known = known.withColumn("partner", partner).where(_reaches(F.col("shared"), F.col("n"), F.col("partner")))
    place = F.row_number().over(bucket.orderBy((F.col("shared") / F.col("n")).desc(), "rep")) - 1
    placed = known.select("rep", "n", "bucket", "shared", place.alias("place"))
    return placed.join(sets.select("rep", "sketch", "parity"), "rep")


def _unlike_bits(a: str, b: str, bits: int) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(bits // 64)])


def _may_link(n: Column, other: Column) -> Column:
    """Whether two rows' sketches differ in no more bits than those of similar enough sets can.

    The parity sketch has a strict limit, which is sharp for sets up to its
    size. The sketch of the bins tells large sets apart: bins of unlike value
    differ in half of their bits, and the limit lies 4.5 standard deviations
    above what sets at the least similarity show; small sets fill fewer bins
    by themselves and so vary more.
    """
    strict = _unlike_bits("parity", "c_parity", PARITY_BITS) * (100 + SIMILARITY_PCT) <= (n + other) * (100 - SIMILARITY_PCT)
    total, apart = 4 * BINS, 1 - SIMILARITY_PCT / 100
    spread = F.sqrt(apart * (1 - apart) / 4 / F.least(n, other, F.lit(BINS)) + apart / 4 / total)
    return strict & (_unlike_bits("sketch", "c_sketch", total) <= total * (apart / 2 + 4.5 * spread))


def _next_pairs(rows: DataFrame, tried: int, more: int) -> DataFrame:
    """Pairs of the next ``more`` centres of each bucket with later members of other components that may be similar enough."""
    names = {"rep": "centre", "n": "cn", "place": "cp", "group": "cg", "sketch": "c_sketch", "parity": "c_parity", "shared": "c_shared"}
    centres = rows.where(F.col("place").between(tried, tried + more - 1)).withColumnsRenamed(names)
    near = (F.col("place") > F.col("cp")) & (F.col("group") != F.col("cg"))
    near &= _reaches(F.least("n", "cn", "shared", "c_shared"), F.col("n"), F.col("cn"))
    near &= _may_link(F.col("n"), F.col("cn"))
    joined = centres.withColumnRenamed("bucket", "b").join(rows, (F.col("b") == F.col("bucket")) & near)
    return joined.select("centre", F.col("rep").alias("member")).distinct()


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    The document with the least doc_id stays; rows that repeat its id and
    text are dropped but one. Different texts under one id all stay if one of
    them does. Rows without doc_id all stay.
    """
    kept = near_duplicates(spark, docs).where("kept and doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    rows = without_clashes(docs, ("doc_id", "text"))
    known = rows.where("doc_id is not null").join(kept, F.col("doc_id") == F.col("id"), "left_semi")
    known = known.withColumn("print", F.xxhash64("text")).dropDuplicates(["doc_id", "print"]).drop("print")
    return known.union(rows.where("doc_id is null")).toDF(*docs.columns)
