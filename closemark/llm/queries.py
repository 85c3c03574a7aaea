"""Queries that run the corpus operators with production settings on full tables in a data directory.

They return digests instead of large texts and token id arrays, so that runs are easy to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.llm import bpe, chat, top_k
from closemark.llm.attention import GatedAttention
from closemark.llm.jaccard import jaccard_groups
from closemark.llm.packing import pack_documents
from closemark.llm.quality_classifier import MIN_SCORE, quality_score, train_classifier
from closemark.llm.quality_rules import apply_quality_rules, order_rules
from closemark.llm.sharding import shard_rows
from closemark.llm.substrings import remove_repeated_passages
from closemark.llm.token_counts import TokenTotals, count_tokens, revised
from closemark.llm.tokenizing import (
    JsonTokenizer,
    RankTokenizer,
    resolve_tokenizer_path,
)
from closemark.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every fiftieth embedding by quantized inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize(F.col("embedding"))
    )
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 40 shards balanced by row count and return each document's position, size and CRC."""
    sharded = shard_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning its token count and both digests."""
    tokenizer = bpe.ByteBPE.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.encode_and_decode(F.col("text"), tokenizer).alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning sizes and digests of its turns and the text in its loss spans.

    A digest needs the full text, so the parts of an oversized conversation are merged into one row for that step only.
    """
    parts = _format_and_parse_turns(turns)
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "loss")))
    aggs = [
        F.sum("n_turns"),
        F.sum("size"),
        F.array_join(sorted_parts.said, ""),
        F.array_join(sorted_parts.loss, ""),
    ]
    reassembled = parts.filter("NOT is_whole").groupBy("conv_id").agg(*aggs)
    conversations = parts.filter("is_whole").drop("part", "is_whole").union(reassembled)
    return conversations.selectExpr(
        "conv_id",
        "bigint(n_turns) AS n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(size) AS formatted_chars",
    )


def token_totals_after(
    spark: SparkSession, batches: Iterable[tuple[int, DataFrame, DataFrame]]
) -> DataFrame:
    """Apply ``(batch_id, removed_docs, added_docs)`` batches and return the token totals for both vocabularies.

    An updated document appears as both removed and added. Replayed batches are ignored.
    """
    multilingual = bpe.ByteBPE.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    tokenizers = {
        PACKING_TOKENIZER: JsonTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER)),
        MULTILINGUAL_RANKS: RankTokenizer(
            multilingual.ranks, multilingual.encode_fragments
        ),
    }
    store = TokenTotals(spark, new_scratch_path(spark, "token-totals"))
    for batch_id, removed_docs, added_docs in batches:
        store.commit(
            revised(
                count_tokens(removed_docs, tokenizers),
                count_tokens(added_docs, tokenizers),
            ),
            batch_id,
        )
    return store.totals()


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule result, its basic counts, and whether it fails on length or repetition."""
    docs = read_table(spark, data_dir, "documents")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(
        docs, order_rules(docs), report=count_columns
    ).selectExpr(
        "doc_id",
        *count_columns,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and the number of documents it matches."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and the CRC of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out of training."""
    quality = quality_score(F.col("text"), trained_classifier(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", quality.alias("quality"))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "quality.score",
            (F.col("quality.score") >= MIN_SCORE).cast("int").alias("predicted"),
            "quality.n_passages",
        )
    )


def trained_classifier(spark: SparkSession, data_dir: str) -> GatedAttention | None:
    """Train the quality classifier on ``data_dir``, holding out a quarter of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` using the training tokenizer and return each piece with the CRC of its token ids."""
    pieces = pack_documents(
        docs, JsonTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER)), END_OF_DOCUMENT
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _format_and_parse_turns(turns: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("size"),
        F.expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS said"
        ),
        F.array_join(chat.extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")
