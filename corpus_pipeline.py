"""From raw documents to training sequences, in stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.chosen_path import similar_documents
from linepulse.llm.jobs import default_tokenizer
from linepulse.llm.mixing import mix_sources
from linepulse.llm.packing import pack_documents, stored_by_length
from linepulse.llm.repeats import with_key
from linepulse.llm.seed_extend import remove_repeated_words
from linepulse.llm.tables import keep, read_table
from linepulse.llm.toxicity import labelled_examples, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    examples = labelled_examples(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, examples).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near copies: the one with the smallest id, null last.

    Rows are told apart by id and text together, so repeated and missing ids do no
    harm.  Texts without a word are copies of nothing, and stay.
    """
    keyed = with_key(docs)
    linked = (similar_documents(keyed.select(F.col("text_key").alias("doc_id"), "text")).where("n_links > 0")
              .select(F.col("doc_id").alias("text_key"), "class_id").distinct())
    copies = keep(keyed.select("text_key", "doc_id").join(linked, "text_key")
                  .groupBy("class_id", "text_key", "doc_id").agg(F.count("*").alias("times")), "near-copies")
    first = copies.groupBy("class_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "times")).alias("row")).select("row.*")
    first = keep(first, "near-copies-first")
    # Stored, so that their sizes are known and texts only move where these keys are too many to send around.
    gone = keep(copies.join(first.where("times = 1"), "text_key", "left_anti").select("text_key"), "near-copies-gone")
    equal = keep(first.where("times > 1").select("text_key"), "near-copies-equal")
    # Rows equal in id and text go together; one of them comes back.
    back = keyed.join(equal, "text_key", "left_semi").dropDuplicates(["text_key"])
    return keyed.join(gone, "text_key", "left_anti").unionByName(back).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere too; those left without a word go."""
    cut = remove_repeated_words(docs).where("n_removed = 0 OR n_removed < n_words").withColumnRenamed("kept_text", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return (docs.join(mix, docs.doc_id.eqNullSafe(mix.mixed_id))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, stored by length."""
    return stored_by_length(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before has stored."""
    docs, done = read_table(spark, sf_dir, "documents"), ()
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"), done)
        done = (docs,)
    return docs
