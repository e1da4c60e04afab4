"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py [--layout] DATA_DIR OUT_DIR

Each stage reads the previous stage's output, and all but the last preserve the input schema. Null,
empty, very long and duplicate documents are handled as described in ``mergeline.llm``, and empty
input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mergeline import build_session
from mergeline.llm import queries
from mergeline.llm.exact_dedup import drop_duplicates
from mergeline.llm.mixing import mix_sources, assign_cyclic_weights
from mergeline.llm.simhash import drop_near_duplicates
from mergeline.llm.toxicity import drop_toxic
from mergeline.sources.scratch import create_scratch_folder, scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, queries.load_and_train_severity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id."""
    return drop_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample by source weight. Each row appears zero, one or two times, with the same id."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_BUDGET, max_epochs=queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to every document chunk, including those of repeated rows."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", resample_by_source_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequence layout."""
    return _run_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences laid out by ``run``, with their token ids, ready for a data loader."""
    return queries.build_token_sequences(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Apply ``stages`` in order, materializing each result in the shared scratch folder."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in stages:
        path = f"{create_scratch_folder(spark, name)}/docs"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    parser.add_argument(
        "--layout", action="store_true", help="write where pieces go, not the ids"
    )
    arguments = parser.parse_args()
    build = run if arguments.layout else build_training_sequences
    build(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
