"""Text jobs over a folder of tables: each function takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import (
    byte_bpe, content, decontamination, licences, merkle, packing, quality_rules, repeats, rule_ensemble, simhash,
    toxicity, vector_codes, warc,
)
from telemart.session import materialize


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    stats = materialize(quality_rules.with_statistics(_table(spark, source_dir, "documents")), "text-stats")
    cutoffs = quality_rules.select_cutoffs(stats, _table(spark, source_dir, "labels"))
    of = F.col("stats")
    return stats.select(
        "doc_id",
        *(of[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality_rules.base_failed(of).alias("base_failed"),
        quality_rules.kept(of, cutoffs).alias("kept"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it, with the matching passage."""
    leaks = decontamination.leaks_of(F.col("text"), _table(spark, source_dir, "benchmark"))
    return _table(spark, source_dir, "documents").select("doc_id", F.inline(leaks))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), with_ids=False)


def repeated_strings_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = repeats.cut_repeats(_table(spark, source_dir, "documents"), length=200)
    return cut.select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def _held_out() -> Column:
    """A fifth of the ids, set aside to judge classifiers on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is good, by rules learned from the labels that are not held out."""
    stats = materialize(quality_rules.with_statistics(_table(spark, source_dir, "documents")), "text-stats")
    labels = _table(spark, source_dir, "labels").where(~_held_out()).select("doc_id", "quality")
    ensemble = rule_ensemble.fit(stats.join(labels, "doc_id"), "quality")
    score = ensemble.score(rule_ensemble.features(F.col("stats")))
    scored = stats.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, by the nearest examples that are not held out."""
    labels = _table(spark, source_dir, "labels").where(~_held_out())
    scored = toxicity.score_documents(_table(spark, source_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"), "nearest")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record of every page after writing all pages to web archives and reading these."""
    records = warc.round_trip(_table(spark, source_dir, "pages"), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", content.main_text_of(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the documents that reads like a licence notice, with its family."""
    return licences.licence_notices(_table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ids = _table(spark, source_dir, "documents").select("doc_id", byte_bpe.token_ids(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decoded_bytes(F.col("ids"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's code and error, with the error of its label and a digest of the codebooks."""
    compressed = vector_codes.compress(_table(spark, source_dir, "embeddings"))
    codes = vector_codes.with_label_errors(materialize(compressed.codes, "vector-codes"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(compressed.digest()).alias("codebooks_sha256"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether a copy with a third of the texts in lower case passes it."""
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    tampered = merkle.row_digest([*columns[:-1], merkle.lower_ascii(columns[-1])])
    digests = _table(spark, source_dir, "documents").select(
        "doc_id", "lang", merkle.row_digest(columns).alias("digest"), F.when(changed, tampered).alias("tampered")
    )
    proofs = merkle.manifest(materialize(digests, "merkle"), "lang", ["doc_id"])
    found = merkle.folded(F.coalesce("leaf.tampered", "leaf.digest"), F.col("path"))
    siblings = F.transform("path", lambda side: F.concat(side["left"], side["right"]))
    return proofs.select(
        "leaf.doc_id", F.col("leaf.digest").alias("leaf"), "subroot", "root", merkle.hashed(siblings).alias("proof_sha256"), found.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
