"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, and returns a digest with
one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    collocations as collocation_mining,
    fill_in_middle,
    licenses,
    likelihood,
    main_text,
    mixing,
    near_duplicates,
    nearest,
    quality,
    shards,
    token_files,
    toxicity,
    word_pieces,
)
from roadpulse.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(tokenizer_dir: str | None) -> str:
    """The word-level BPE vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return word_pieces.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, at most twice its own."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules per document; labels name the trusted documents."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    judged = quality.judge_quality(_table(spark, tables_dir, "documents"), trusted)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "score")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents, shuffled, to 16 shards of equal row counts; returns each one's place."""
    written = shards.write_shards(_table(spark, tables_dir, "documents"), run_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 2-word shingles, one document kept of each."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2, least_percent=80)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; checksums of the ids and of the decoded text."""
    return word_pieces.token_digests(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer_dir))


def token_files_read_back(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read each document's ids back from them."""
    blocks = token_files.write_token_files(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer_dir), end_id=2)
    return token_files.token_file_digests(blocks)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def _is_held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that is kept back from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, held_out = _table(spark, tables_dir, "documents"), _is_held_out(5, 0)
    model = toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 likelihood of every document under a model learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (~_is_held_out(7, 2)).alias("training"))
    scored = likelihood.score_texts(docs, _vocabulary(tokenizer_dir))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document at line ends for fill-in-the-middle training; checksums of the result and of the text rebuilt."""
    moved = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text("output", "form")
    sha256 = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"), sha256(restored).alias("restored_sha256")
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document: how many names, where they begin, and all labels."""
    scanned = licenses.find_licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    scanned = scanned.withColumn("names", F.filter("licences", lambda found: found["notice"] < len(licenses.LICENCE_NAMES)))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").cast("long").alias("first_word"),
        F.array_max("names.start").cast("long").alias("last_word"),
        labels(F.col("names")).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.share"), F.lit(0.0)).alias("score"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases used a hundred times or more."""
    return collocation_mining.mine_collocations(_table(spark, tables_dir, "documents"))
