"""Jobs over the ``documents`` table: each applies one operator to all of it.

``base_dir`` holds the tables as ``<name>.parquet``. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import byte_pairs, collocations, mixing, packing, quality, search, sharding, simhash, suffixes, token_files, toxicity
from barflow.session import fresh_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def perplexity_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countable quality rules and a band of usual perplexities for every document."""
    return quality.perplexity_rules(table(spark, base_dir, "documents"))


def trusted_text_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every document reads like the trusted ones of its language."""
    return quality.trusted_text_classifier(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def held_out():
    """A fifth of all documents, by a checksum of their ids, from whose labels nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents that are not held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, base_dir, "labels").where(~held_out()))
    return toxicity.toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                                 (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of 2,048 ids, with a checksum of every piece."""
    pieces = packing.pack(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match every hundredth document best, by BM25 over all its words."""
    docs = table(spark, base_dir, "documents")
    return search.search(docs, docs.where("doc_id % 100 = 0"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and each document's place in its shard."""
    placed = sharding.shard(table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as files of token ids, read the files back, and sum up each document's ids."""
    path = fresh_path(spark, "token_files")
    token_files.write_token_files(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by byte pairs, decode the ids, and return digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_pairs.decode(byte_pairs.encode(table(spark, base_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text over 100 bytes or more, and a digest of what is left."""
    left = suffixes.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of sources takes of every document, repeats counted, beside its source's target."""
    mixed = mixing.with_copies(table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(table(spark, base_dir, "documents"))
