"""Pipeline from raw documents to training token ids. Each stage writes Parquet that the next stage reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.bpe import BytePairCodec
from stintwise.llm.jaccard import drop_near_duplicates
from stintwise.llm.mixing import mix_sources
from stintwise.llm.piece_cache import resolve_tokenizer_path
from stintwise.llm.quality import drop_low_quality
from stintwise.llm.queries import BYTE_PAIR_RANKS, MIX_CONFIG, read_corpus_table
from stintwise.llm.scratch import save_durable
from stintwise.llm.substrings import drop_repeated_passages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including all null and empty texts. Other rows are unchanged."""
    return drop_low_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are not clustered and are kept.

    This stage and the next two treat rows with the same id as one document, and assign an id to rows without one.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, drop documents left empty, and recompute `n_chars` (null for null text)."""
    deduped = drop_repeated_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampling duplicates rows; documents without words are excluded.

    Sampling ties are broken by the smaller id, so reruns select the same documents.
    """
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with `ids` and `n_tokens`, overwriting columns with those names. Null text yields no ids."""
    encoded = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS)).encode(docs)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("source_mix", mix_documents),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads full texts, keeps other columns, and returns empty for empty input."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_durable(stage(spark, docs, sf_dir))
    return docs
