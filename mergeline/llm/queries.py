"""Run the corpus operators with production settings on a directory with ``documents.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.llm.bloom_lm import train_bloom_lm, with_lm_scores
from mergeline.llm.encoding import Encoder, resolve_vocabulary_path
from mergeline.llm.exact_dedup import find_duplicates
from mergeline.llm.mixing import plan_mixes, assign_cyclic_weights
from mergeline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from mergeline.llm.sharding import assign_shards
from mergeline.llm.simhash import find_near_duplicate_groups
from mergeline.llm.texts import limit_arrow_batch_size, text_or_empty
from mergeline.llm.token_counts import compute_length_histogram, compute_length_profile
from mergeline.llm.toxicity import SeverityModel, train_severity_model, with_toxicity
from mergeline.llm.unigram_lm import count_tokens, compute_unigram_scores

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
# A toxic document is graded moderate at 4 or more offending words and severe at 10 or more.
SEVERITY_STEPS = (4, 10)
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 2_048
END_ID = 0
N_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and tokens retained by truncation at each token length."""
    encoder = Encoder(resolve_vocabulary_path(TOKENIZER_FILE))
    return compute_length_profile(
        compute_length_histogram(read_documents(spark, data_dir), encoder)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the n-gram model and the unigram baseline.

    Both models train on 6/7 of the documents, split by id hash. Rows with a null id are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    train_df = docs.filter(~F.col("held_out"))
    with limit_arrow_batch_size(spark):
        model = train_bloom_lm(train_df)
        vocabulary = count_tokens(train_df)
        scored_df = compute_unigram_scores(with_lm_scores(docs, model), vocabulary)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def load_and_train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the toxicity model on the binary labels in ``labels.parquet``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grades = labels.select("doc_id", F.col("toxic").alias("grade"))
    return train_severity_model(
        read_documents(spark, data_dir), grades, escalate_at=SEVERITY_STEPS
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3 (severe), and toxicity flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_toxicity(docs, load_and_train_severity_model(spark, data_dir)).drop(
        "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mixes(docs, weights, [MIX_BUDGET], max_epochs=MAX_EPOCHS).drop("budget")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication, ignoring whitespace."""
    return find_duplicates(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digested
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        docs, Encoder(resolve_vocabulary_path(TOKENIZER_FILE)), SEQUENCE_TOKENS, END_ID
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = (
        _tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def build_token_sequences(docs: DataFrame) -> DataFrame:
    """Return the sequences described by ``build_sequence_layout``, with their token ids."""
    return assemble_sequences(pack_pieces(_tokenize_documents(docs), SEQUENCE_TOKENS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_sequence_layout`` on all documents."""
    return build_sequence_layout(read_documents(spark, data_dir))


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and text checksum.

    Shards are balanced by row count, so adding one reassigns all rows and ``grown_shard`` is null.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
