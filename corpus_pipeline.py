"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so losing an executor never
recomputes a completed stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm import plans
from habitlens.llm.frames import nest_columns, checkpoint_to_storage, unnest_columns
from habitlens.llm.language_id import fit_language_model, identify_language
from habitlens.llm.packing import pack_chunks
from habitlens.llm.simhash import deduplicate_by_group, simhash_groups
from habitlens.llm.suffix_dedup import remove_repeats

# Low enough that a document split evenly between two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is recognised by a model trained on the input's labels.

    Null texts and texts with no letters are dropped. A null or incorrect ``lang`` does not exclude
    a row, and duplicate rows get the same score. If no row has a label, all rows are dropped.
    """
    scored_df = identify_language(
        nest_columns(docs, text=F.col("text")), fit_language_model(docs)
    )
    return unnest_columns(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Duplicate rows share a group, as do all texts that contain no words.
    """
    groups = simhash_groups(docs, plans.SHINGLE_WORDS, plans.SIMHASH_RADIUS)
    return deduplicate_by_group(docs, groups)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from each text and recompute ``n_chars``.

    A passage qualifies if it meets the minimum length in either bytes or words. Documents whose
    text ends up null or empty are dropped.
    """
    cleaned_df = remove_repeats(
        docs, plans.MIN_REPEAT_BYTES, min_words=plans.MIN_REPEAT_WORDS
    )
    cleaned_df = cleaned_df.filter(F.col("text") != "")
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed, including duplicates. A null or empty text yields only the end token id.
    """
    return pack_chunks(plans.build_training_chunks(docs), plans.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields no chunks."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
