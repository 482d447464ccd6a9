"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (alignment, decontaminate, language, licenses, merkle, neardup, neighbours, packing,
                           perplexity, quality, repeats, tokenfile, tokens, toxicity)
from skyledger.session import checkpoint_dir, saved

# A vocabulary that folds case and drops white space, so words can be encoded one by one.
TOKENIZER = "word_bpe_49k.json"
# Two vocabularies that keep every byte.
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that also occur in benchmark windows, and the items found."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to; one of each group is kept."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has: counts and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                               F.sha2(words, 256).alias("kept_sha256"))


def _fold(folds: int = 5) -> F.Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a byte model and a word model of four fifths of all documents."""
    scored = perplexity.score_documents(read_table(spark, data_dir, "documents"), _fold() != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted from its text by models of four fifths of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.LanguageModel(docs.where(_fold() != 0))
    found = model.predict(docs, keep=["doc_id"])
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def _tokenizer(folder: str | None) -> str:
    return tokens.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents in training sequences of 4,096 ids: a row for each piece, with its ids."""
    return packing.pack_documents(docs, _tokenizer(tokenizer_dir), end=2, by_word=True)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of the table in training sequences, with a digest of each piece's ids."""
    pieces = training_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token ids, written to compressed files in the shared folder and read back."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenfile.write_tokens(read_table(spark, data_dir, "documents"), path, _tokenizer(tokenizer_dir),
                           end=1, by_word=True)
    return tokenfile.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A classifier of what the table of labels calls toxic, learned from four fifths of its documents."""
    labels = read_table(spark, data_dir, "labels").where(_fold() != 0)
    return toxicity.ToxicityModel(toxicity.labelled_sample(docs, labels, "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and whether it is likelier than not."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_model(spark, docs, data_dir).score(docs, keep=["doc_id"])
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", "quality.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the hash tree over the table, and a check of its proof.

    The check is also shown failing: where 3 divides the checksum of a document's id, it runs
    on a copy whose text was put into lower case.
    """
    docs = read_table(spark, data_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    digest = lambda text: merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    rows = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(text).alias("given"))
    folded = merkle.root_from(F.col("given"), F.col("merkle.path"))
    siblings = F.flatten(F.transform("merkle.path", lambda step: step["siblings"]))
    return (merkle.add_proofs(rows, "lang", "doc_id", "leaf")
            .select("doc_id", "leaf", "merkle.subroot", "merkle.root",
                    F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens in two vocabularies line up, and how usual these links are in the corpus."""
    read = lambda name, mode: open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), mode)
    with read(ALIGNED_TOKENIZERS[0], "r") as first, read(ALIGNED_TOKENIZERS[1], "rb") as second:
        found = alignment.align_texts(read_table(spark, data_dir, "documents"), first.read(), second.read(), ["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = saved(found.select(*(c for c in found.columns if c != "groups"), digest))
    return alignment.count_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                "groups_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every vector whose id 20 divides, among all vectors of the table."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = saved(neighbours.build_index(vectors, "vec_id", "embedding"))
    return neighbours.nearest(index, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", 20)
