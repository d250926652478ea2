"""Jobs over a folder of text tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job is ``job(spark, folder) -> DataFrame`` with one row per document,
page, piece or projection, and runs its operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (
    byte_bpe, decontamination, language_model, licenses, line_quality, merkle, near_duplicates, packing, site_quality,
    toxicity, unigram_tokens, url_rules, whitening,
)
from cartwise.llm.url_rules import UrlRule

URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file; the folder TOKENIZER_DIR exists on every worker."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    return F.coalesce(fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity per document; a fifth of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs.where(~held_out(5)), table(spark, folder, "labels").where(~held_out(5)))
    scored = docs.select(
        "doc_id", held_out(5).alias("held_out"), toxicity.toxicity_score(docs, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.contamination(table(spark, folder, "benchmark"), F.col("text"))
    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules per document."""
    return line_quality.judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality per document from its text and the record of its source and language."""
    return site_quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels")).select(
        "doc_id", "evidence", "host_p", "section_p", "quality", "kept"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block per page, by the longest rule that fits its URL."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates per document: four-word n-grams, 85 per cent alike."""
    return near_duplicates.near_duplicate_components(table(spark, folder, "documents"), words=4, percent=85)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores per document; a tenth of the ids is held out from training."""
    scores = language_model.score_texts(table(spark, folder, "documents"), ~held_out(10))
    return scores.withColumn("held_out", held_out(10))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram-tokenizer tokens per document."""
    count = unigram_tokens.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return table(spark, folder, "documents").select("doc_id", count.alias("n_tokens"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof per document, tried on texts of which about half have lost their line breaks."""
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    return merkle.prove_rows(table(spark, folder, "documents"), columns, found={"text": text})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Projections of each embedding on the 16 main directions, with unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and the digest of the text decoded from them."""
    coded = byte_bpe.encode_texts(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_decoded=True
    )
    return coded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
