"""Corpus jobs with their production settings. Each job processes full tables from a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
    zeroifnull,
)

from lendlake.llm import chat_template, fingerprints, mixing
from lendlake.llm.alignment import LinkCounts, align_tokens
from lendlake.llm.contamination import find_contamination
from lendlake.llm.frames import literal_dataframe
from lendlake.llm.lexicon_fit import fit_lexicon
from lendlake.llm.near_duplicates import cluster_near_duplicates
from lendlake.llm.pieces import encode_pieces
from lendlake.llm.postings import write_index
from lendlake.llm.quality import build_language_references, with_quality
from lendlake.llm.reply_trees import to_reply_chains, format_best_paths
from lendlake.llm.substrings import remove_repeated_passages
from lendlake.llm.token_groups import TokenizerPair
from lendlake.llm.token_shards import write_token_shards
from lendlake.llm.toxicity import STARTER_LEXICON, Lexicon, with_toxicity
from lendlake.llm.url_rules import RULE_SCHEMA, apply_url_rules
from lendlake.session import checkpoint_df, repartition_if_small
from lendlake.sources.folder import Folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = mixing.round_robin_weights([1, 2, 3])

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# If no site rule matches, hosts containing one of these tokens are blocked.
SPAM_HOST_TOKENS = ("adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table. A single file may have only one row group, so it is repartitioned across cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        repartition_if_small(docs, ["doc_id"]) if len(docs.inputFiles()) == 1 else docs
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the `labels` table, excluding the holdout set.

    No hand-picked terms are included, which keeps the holdout evaluation unbiased. If no terms are learned, the
    lexicon flags nothing.
    """
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out()
    )
    return fit_lexicon(docs, labels, Lexicon({}, STARTER_LEXICON.exceptions))


def fingerprint_similarity(versions: DataFrame) -> DataFrame:
    """Compare the fingerprint of each `text` with those of its `edited` version and an unrelated `next` text."""
    with_metadata = versions.select(
        "doc_id",
        zeroifnull(length("text")).cast("long").alias("n_chars"),
        _sha256(col("edited")).alias("edited_sha256"),
        "text",
        "edited",
        "next",
    )
    return fingerprints.with_fingerprints(
        with_metadata, {"text": "own", "edited": "edited", "next": "next"}
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint_digest("own").alias("fingerprint"),
        fingerprints.fingerprint_digest("edited").alias("edited_fingerprint"),
        fingerprints.jaccard_similarity("own", "edited").alias("near_edited"),
        fingerprints.jaccard_similarity("own", "next").alias("near_next"),
        size("own.hashes").cast("long").alias("n_anchors"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site `rule` matching its URL, falling back to a spam `pattern`."""
    rules = [(*rule, 1) for rule in SITE_RULES] + [
        (f"*^{token}^*", "", "block", 0) for token in SPAM_HOST_TOKENS
    ]
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return apply_url_rules(
        pages, literal_dataframe(spark, rules, RULE_SCHEMA)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(priority = 1, rule, NULL) AS rule",
        "verdict",
        "IF(priority = 0, rule, NULL) AS pattern",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from lexicon training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = with_toxicity(docs, train_lexicon(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and report removed word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus as shards, then read back each document's offset, token count and checksum."""
    path = Folder.scratch(spark, "token-shards").path
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = write_token_shards(
        docs,
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sizes = checkpoint_df(
        mixing.document_sizes(read_documents(spark, data_dir)).repartition("doc_id")
    )
    copy_counts = mixing.with_copy_counts(sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one kept from each cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from the corpus's language references, and filter verdict."""
    docs = read_documents(spark, data_dir)
    return with_quality(
        docs.select("doc_id", "text", "lang"), build_language_references(docs)
    ).drop("text", "lang")


def conversation_round_trips(turns: DataFrame) -> DataFrame:
    """Format linear conversations, parse the output, and return digests of the turns and the loss-span text."""
    formatted = col("formatted")
    parsed = format_best_paths(to_reply_chains(turns)).select(
        col("tree_id").alias("conv_id"),
        chat_template.parse_turns(formatted).alias("turns"),
        chat_template.extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        _sha256(col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = TokenizerPair(
        resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )
    aligned = align_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizers
    )
    digest = when(col("n_groups") > 0, _sha256(col("groups"))).otherwise("")
    scored = LinkCounts(
        aligned.withColumn("groups_sha256", digest).drop("groups"), tokenizers
    ).per_document()
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, and report the benchmark items each document overlaps and its overlapping word count."""
    index = write_index(
        read_documents(spark, data_dir), Folder.scratch(spark, "postings").path
    )
    contamination = find_contamination(
        index, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _sha256(array_join(sort_array(col("items").cast("array<string>")), ",")).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
