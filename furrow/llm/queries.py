"""Queries over the text tables: each applies one corpus operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (
    block_topk,
    line_runs,
    main_text,
    mixing,
    near_duplicates,
    repeats,
    secret_scan,
    small_world,
    token_files,
    word_tokens,
)
from furrow.llm.store import Store
from furrow.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count, group and whether it is kept, of every document."""
    return near_duplicates.near_duplicates(spark, read_table(spark, sf_dir, "documents"))


def token_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the stored token file."""
    path = f"{Store(spark, 'token-file').path}/ids"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_file(spark, read_table(spark, sf_dir, "documents"), tokenizer, path)
    return token_files.read_token_file(spark, path, with_ids=False)


def word_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_tokens.encode_documents(spark, read_table(spark, sf_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 highest integer scores for every 50th vector, over all vectors."""
    return block_topk.top_k(spark, read_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0", 5)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector, over all vectors."""
    return small_world.nearest(spark, read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", 20)


def repeated_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs, and how many lines went."""
    return line_runs.remove_repeated_lines(spark, read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    return mixing.mix_sources(spark, read_table(spark, sf_dir, "documents"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(spark, read_table(spark, sf_dir, "pages"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats a long string, and a digest of what is left."""
    cut = repeats.remove_repeats(spark, read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(spark, read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"),
    )
