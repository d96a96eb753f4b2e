"""Jobs over a corpus folder: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import (
    html_text,
    jaccard_join,
    license_scan,
    line_rules,
    ngram_lm,
    packing,
    passages,
    pieces,
    quality,
    simhash,
    vector_search,
)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from co-trained text and metadata views."""
    return quality.quality_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions and notices in all documents."""
    return license_scan.scan_licenses(corpus_table(spark, folder, "documents"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = corpus_table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, and the text decoded from them."""
    return pieces.piece_ids(spark, corpus_table(spark, folder, "documents"), pieces.default_model())


def shared_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones."""
    return passages.shared_passages(corpus_table(spark, folder, "documents"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a word-pair model."""
    return ngram_lm.document_scores(corpus_table(spark, folder, "documents"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return html_text.page_texts(corpus_table(spark, folder, "pages"))


def line_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the line rules for all documents."""
    return line_rules.rule_report(corpus_table(spark, folder, "documents"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of all documents lie in training sequences."""
    docs = corpus_table(spark, folder, "documents")
    return packing.piece_digest(packing.pack_documents(spark, docs, packing.default_tokenizer()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share at least 85 in a hundred of their shingles."""
    return jaccard_join.similar_documents(corpus_table(spark, folder, "documents"))
