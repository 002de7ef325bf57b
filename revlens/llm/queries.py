"""Corpus operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.extraction import extract_pages
from revlens.llm.fertility import judge_quality
from revlens.llm.fingerprint import compare_with_edits
from revlens.llm.language import language_of, learn_profiles
from revlens.llm.mixing import mix_sources
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.ranked_search import index_documents, search
from revlens.llm.similar_sets import similar_documents
from revlens.llm.token_store import read_tokens, write_tokens
from revlens.llm.toxicity import learn_toxicity, toxicity_of
from revlens.llm.url_filter import judge_urls
from revlens.llm.vocabulary import tokenizer_path
from revlens.operators.url_labels import url_labels
from revlens.sources.tables import new_path, read_table

#: Rules of the page filter: a host with all its subdomains, and the start of a path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules allow, and path templates learned from these and from people's verdicts."""
    labels = url_labels(read_table(spark, data_dir, "url_verdicts"))
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store and read back where each lies."""
    path = new_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and which documents they keep."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "chars_per_token", "byte_share", "entropy")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, marked as held out, is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them, marked as held out, is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(4) != 2)
    scored = docs.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), toxicity_of("text", learn_toxicity(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    path = new_path(spark, "term_lists")
    index_documents(read_table(spark, data_dir, "documents"), path)
    return search(spark, path, read_table(spark, data_dir, "benchmark"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document with those that share nearly all of its shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
