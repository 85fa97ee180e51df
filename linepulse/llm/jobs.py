"""Corpus jobs over stored tables: each reads its table whole and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.chosen_path import similar_documents
from linepulse.llm.language_id import identify_language
from linepulse.llm.mixing import mix_sources
from linepulse.llm.packing import pack_documents, stored_by_length
from linepulse.llm.sampling import fold
from linepulse.llm.seed_extend import remove_repeated_words
from linepulse.llm.suffix_dedup import remove_repeated_bytes
from linepulse.llm.tables import read_table
from linepulse.llm.top_k import exact_top_k
from linepulse.llm.toxicity import labelled_examples, score_toxicity
from linepulse.llm.vector_dedup import link_vectors
from linepulse.llm.warc import read_archives, write_archives


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, location, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector")))
    return exact_top_k(vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), vectors)


def repeated_bytes_removed(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere."""
    return remove_repeated_bytes(read_table(spark, location, "documents")).drop("kept")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Web pages written to archives and read back."""
    return read_archives(write_archives(read_table(spark, location, "pages"))).drop("payload")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Documents as token sequences of power-of-two lengths, with a checksum of the ids."""
    pieces = stored_by_length(pack_documents(read_table(spark, location, "documents"), default_tokenizer()))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document enter a mix of sources weighted 5, 2, 1."""
    return mix_sources(read_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four folds in five."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    examples = labelled_examples(documents, read_table(spark, location, "labels").where(fold("doc_id", 5) != 0))
    return score_toxicity(documents, examples).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def repeated_words_removed(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without 35-word windows that occur elsewhere."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    return remove_repeated_words(documents).drop("kept_text")


def similar_document_classes(spark: SparkSession, location: str) -> DataFrame:
    """Each document's class among documents that share four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, location, "documents"))


def linked_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Each vector's links and group at a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, location, "embeddings"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learnt from the known languages of three folds in four."""
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    return identify_language(documents.drop("lang"), documents.where(fold("doc_id", 4) != 2)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
