"""Corpus preprocessing: toxicity filtering, near-duplicate and substring deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. No stage truncates long texts, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lendlake.llm import jobs
from lendlake.llm.mixing import mix_sources
from lendlake.llm.near_duplicates import drop_near_duplicates
from lendlake.llm.pieces import encode_pieces
from lendlake.llm.substrings import remove_repeated_passages
from lendlake.llm.toxicity import with_toxicity
from lendlake.sources.folder import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on `labels`.

    Null and empty texts are kept, and duplicate rows get the same prediction. Texts are scored without truncation,
    all input columns are preserved, and empty input produces empty output.
    """
    scored = with_toxicity(_pack_metadata(docs), jobs.train_lexicon(docs, sf_dir))
    return _unpack_metadata(scored.filter("predicted = 0"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form a single cluster.

    Exact duplicate rows are also deduplicated. Texts are compared without truncation, all input columns are
    preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars` if present, and drop fully removed documents.

    Documents with nothing to remove are unchanged, including null and empty ones, and duplicate rows are not matched
    against each other. Texts are searched without truncation, all other columns are preserved, and empty input
    produces empty output.
    """
    deduplicated = remove_repeated_passages(_pack_metadata(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("rest.n_chars")
        )
        deduplicated = deduplicated.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_metadata(deduplicated, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their `doc_id`.

    Null and empty texts have size 0, long texts count in full, and rows with the same id are sampled together. All
    input columns are preserved, and empty input produces empty output.
    """
    return _unpack_metadata(
        mix_sources(
            _pack_metadata(docs).withColumn("source", col("rest.source")),
            jobs.SOURCE_WEIGHTS,
        ),
        docs,
    )


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, replacing its text with `ids`, `n_tokens` and the `decoded` text.

    Null and empty texts produce no ids, texts are not truncated, and duplicate rows are encoded independently.
    Existing columns with those three names are overwritten, and empty input produces empty output.
    """
    encoded = encode_pieces(
        docs, jobs.resolve_tokenizer_path(jobs.PIECE_MODEL), decode=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory."""
    docs = jobs.read_documents(spark, sf_dir)
    scratch_dir = Folder.scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = (scratch_dir / name).store(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all non-text columns in `rest` to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_metadata(packed: DataFrame, original: DataFrame) -> DataFrame:
    return packed.select(
        *[
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in original.columns
        ]
    )
