"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Every job takes ``(spark, folder)``, works on all documents in full, and
returns one row per document.  Jobs that learn leave one fold of the documents
out, so that their results can be measured there (``held_out``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.llm import bpe, decontamination, fingerprints, language_id, line_dedup, ngram_join, pii, quality, secrets, spans, token_files, toxicity
from mensa.llm.text import fold_remainder, read_table
from mensa.session import new_output_path

# Folds by document id; labels of the held-out one are never learnt from.
LABEL_FOLDS, HELD_OUT_LABELS = 5, 0
LANGUAGE_FOLDS, HELD_OUT_LANGUAGES = 4, 2
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
VOCABULARY = "word_bpe_49k.json"
DOCUMENT_END = 2               # id behind the last token of each document


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def held_out_labels() -> Column:
    return fold_remainder(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_LABELS


def scored(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", held_out_labels().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, to keep insults out of a corpus."""
    labels = read_table(spark, folder, "labels").where(~held_out_labels())
    return scored(toxicity.score_toxicity(read_table(spark, folder, "documents"), labels), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is worth training on, by readable rules."""
    labels = read_table(spark, folder, "labels").where(~held_out_labels())
    return scored(quality.score_quality(read_table(spark, folder, "documents"), labels), GOOD_FROM)


def language_labels(documents: DataFrame) -> DataFrame:
    """The documents that language models may learn from."""
    return documents.where(fold_remainder(F.col("doc_id"), LANGUAGE_FOLDS) != HELD_OUT_LANGUAGES)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it is too unlike all known ones."""
    documents = read_table(spark, folder, "documents")
    found = language_id.identify_languages(documents, language_labels(documents))
    held_out = fold_remainder(F.col("doc_id"), LANGUAGE_FOLDS) == HELD_OUT_LANGUAGES
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier one has, up to one edit."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "kept_text", "lines_removed")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        digest(F.array_join("found.items", ",")).alias("items_sha256"), "contaminated", "found.spans")


def counted_spans(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Spans as text with a count of each plain kind and a digest of the plain spans."""
    counts = [F.size(spans.of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, digest(spans.written(spans.of_kinds(F.col("spans"), *kinds))).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"), *more)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents give away credentials."""
    return counted_spans(secrets.find_secrets(read_table(spark, folder, "documents")), secrets.PLAIN_KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents name people's addresses, cards, phones and accounts, and how sure each find is."""
    scores = F.transform("spans", lambda s: s["score"]).alias("scores")
    return counted_spans(pii.find_personal_data(read_table(spark, folder, "documents")), pii.PLAIN_KINDS, scores)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near copies of each other, and how many different texts each links with."""
    return ngram_join.group_similar(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def vocabulary_path(tokenizers: str | None = None) -> str:
    """The vocabulary file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_column(spark, F.col("text"), vocabulary_path(tokenizers))
    tokens = read_table(spark, folder, "documents").select("doc_id", encoded.alias("tokens"))
    return tokens.select("doc_id", (F.octet_length("tokens.token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("tokens.token_ids", 256).alias("ids_sha256"), digest(F.col("tokens.decoded")).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token files, then read back where each document lies, with a checksum of its ids."""
    encoder = token_files.Encoder.read(vocabulary_path(tokenizers), DOCUMENT_END)
    written = new_output_path(spark, "token_files")
    token_files.write_tokens(read_table(spark, folder, "documents"), encoder, written)
    return token_files.read_tokens(spark, written, with_ids=False)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, tried on an edit: the second half of the text gives way to the start of the next document."""
    rows = fingerprints.with_next(read_table(spark, folder, "documents").select("doc_id", "text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next.text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return rows.select("doc_id", n.cast("long").alias("n_chars"), digest(F.col("edited")).alias("edited_sha256"),
                       fingerprints.written(F.col("print")).alias("fingerprint"), fingerprints.written(F.col("edited_print")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       fingerprints.likeness(F.col("print"), F.col("next.print")).alias("near_next"),
                       fingerprints.edited_paragraphs(F.col("print"), F.col("edited_print")).alias("edited_paragraphs"))
