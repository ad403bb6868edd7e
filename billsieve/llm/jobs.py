"""Jobs that run each corpus operator on a full table in a data folder, using the production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from billsieve.llm import (
    mixing,
    piece_coding,
    pii,
    quality,
    sharding,
    simhash,
    vector_search,
)
from billsieve.llm.frames import project, read_corpus, stored, word_count
from billsieve.llm.line_dedup import remove_repeated_lines
from billsieve.llm.piece_model import load_piece_model
from billsieve.llm.span_dedup import remove_repeated_spans
from billsieve.llm.url_filter import Rule, apply_url_rules
from billsieve.session import output_folder

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the spans in standard formats."""
    detected = pii.find_pii(read_corpus(spark, data_dir).select("doc_id", "text"))
    base_spans = F.filter("pii", lambda span: ~span["learned"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    summary_columns = {
        "base_sha256": sha2(format_spans(base_spans), 256),
        "spans": format_spans(col("pii")),
    }
    return project(
        detected, "doc_id", *map(count_spans, pii.PII_KINDS), **summary_columns
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to eight shards of nearly equal byte size and return a manifest of the written shards."""
    shards = sharding.write_shards(
        read_corpus(spark, data_dir), output_folder(spark, out_dir), NUM_SHARDS
    )
    return shards.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus and report what was removed from each text."""
    return remove_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality counts and flag outliers for its language and source."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang", "source")
    flagged = quality.add_quality_flags(
        quality.compute_quality_counts(docs).drop("text")
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged.select(
        "doc_id",
        *counts,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, find the five other quantized embeddings with the highest inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = project(
        embeddings, "vec_id", vector=vector_search.quantize(col("embedding"))
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return vector_search.search(
        vector_search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's URL against the site rules, falling back to the blocklist globs."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "fallback")


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus and report what was removed from each text."""
    return remove_repeated_spans(read_corpus(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with round-robin source weights 1, 2 and 3."""
    sizes = stored(
        project(
            read_corpus(spark, data_dir),
            "doc_id",
            "source",
            size=word_count(col("text")),
        )
    )
    plan = mixing.plan_mix(
        sizes,
        mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        size=col("size"),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the original text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return piece_coding.encode_and_verify(docs, load_piece_model(model_file))
