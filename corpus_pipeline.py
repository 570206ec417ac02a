"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns. See each operator's documentation for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm.corpus import in_fold, read_corpus_table
from stayledger.llm.decontamination import drop_contaminated
from stayledger.llm.mixing import assign_cyclic_weights, mix_sources
from stayledger.llm.pii import mask_pii, build_seed_examples, train_pii_tagger
from stayledger.llm.quality import drop_low_quality, train_quality_model
from stayledger.llm.queries import QUALITY_HOLDOUT, SOURCE_WEIGHTS
from stayledger.llm.simhash import drop_near_duplicates
from stayledger.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return drop_low_quality(docs, train_quality_model(docs, labels))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped."""
    return mask_pii(docs, train_pii_tagger(build_seed_examples(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to approximate the target source weights, emitting each document up to twice (see ``copy_no``)."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_people),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
