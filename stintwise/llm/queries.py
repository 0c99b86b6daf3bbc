"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

When an operator produces text, ids or files, its job reports their sizes and digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.alignment import align_tokens, score_links
from stintwise.llm.bpe import BytePairCodec
from stintwise.llm.chat import format_chats
from stintwise.llm.columns import select_id_and_text, extract_words
from stintwise.llm.jaccard import near_duplicate_components
from stintwise.llm.language import train_language_model
from stintwise.llm.mixing import plan_mix
from stintwise.llm.piece_cache import resolve_tokenizer_path
from stintwise.llm.quality import evaluate_quality
from stintwise.llm.sharding import ShardTree, assign_shards
from stintwise.llm.site_templates import extract_main_text
from stintwise.llm.substrings import remove_repeated_passages
from stintwise.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from stintwise.llm.top_k import quantize, top_k_search
from stintwise.sources.tables import table_path
from stintwise.workspace import output_folder

MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SHARDS = ShardTree.even(regions=2, racks_per_region=2, shards_per_rack=4)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and rule results. `base_failed` flags short or repetitive documents."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return codec.round_trip(
        select_id_and_text(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_furniture_blocks"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        select_id_and_text(read_corpus_table(spark, data_dir))
    ).withColumn("kept", extract_words("text"))
    return deduped.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read them back and return each document's offset and checksum."""
    folder = output_folder(spark, output_dir, "token_files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    tokenizer_config = TokenizerConfig(
        tokenizer_path, end_id=1, by_word=True, parted_marks=".,:;!?"
    )
    write_token_files(read_corpus_table(spark, data_dir), folder, tokenizer_config)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards by key alone, and also report its shard after adding a 17th."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, SHARDS).withColumn(
        "grown_shard", SHARDS.grown().shard_of(F.col("doc_id"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.8 over five-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, data_dir))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding those that are a prefix of another conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score pairs with the same end offset by frequency."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        read_corpus_table(spark, data_dir),
        *tokenizer_paths,
        "end",
        [*count_cols, "id_pairs", "notation"]
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = score_links(aligned.select("doc_id", *count_cols, "id_pairs", digest))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")
