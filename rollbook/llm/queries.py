"""Queries that apply each corpus operator to a full table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from rollbook.llm import (
    licenses,
    lines,
    mixing,
    packing,
    quality,
    simhash,
    substrings,
    top_k,
    urls,
)
from rollbook.llm.corpus import read_table, salted_join
from rollbook.llm.license_templates import BASE_TEMPLATES
from rollbook.llm.urls import ALLOW, BLOCK, UrlRule

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with the source targets."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    mix = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sample_stats = mix.schedule.groupBy("key").agg(
        count("*").alias("copies"), F.min("position").alias("first_position")
    )
    with_targets = salted_join(
        sizes, mix.targets.drop("source"), "queue", col("key"), "inner"
    )
    copies = coalesce("copies", lit(0))
    return with_targets.join(sample_stats, "key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "first_position",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus and report each document's score and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs), "score")
    return scored.select(
        "doc_id", "score", (col("score") >= quality.DEFAULT_THRESHOLD).alias("keep")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches among all quantized embeddings for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings and report each document's removal counts and output hash."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or trees trained on the rule-labeled pages."""
    classified = urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, best score and base template match positions."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_labels = [template.label for template in BASE_TEMPLATES]
    base_notices = F.filter("notices", lambda notice: notice["label"].isin(base_labels))

    def format_labels(column: str) -> Column:
        return array_join(sort_array(array_distinct(column)), ",")

    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report each piece's position and checksum."""
    pieces = packing.explode_pieces(
        packing.pack_sequences(read_table(spark, data_dir, "documents"))
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its component at Hamming radius 3."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and report each text and its removal count."""
    cleaned = lines.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "text")
