"""From raw documents to the token ids of a training mix, in five stages.

``run`` applies the stages to the table ``documents`` of a folder of tables.
Each stage is written as Parquet under ``spark.checkpoint.dir`` and read back
by the next, so a stopped executor costs at most one stage's tasks. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import mixing, near_duplicates, quality, toxicity, word_pieces
from roadpulse.llm.intermediates import written


#: The columns of documents that the stages read.
READ = ("doc_id", "text", "source")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def _set_aside(docs: DataFrame) -> DataFrame:
    """All columns that no stage reads in a single one, so that none clashes with a stage's own columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias("_none"), *others).alias("_others"))


def _put_back(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, in its order."""
    return docs.select(*[F.col(c) if c in READ else F.col("_others")[c].alias(c) for c in like.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; labels name the trusted ones to compare with.

    A null text has no words and goes. Repeated rows share their verdict.
    """
    trusted = _labels(spark, tables_dir).where("quality = 1")
    judged = quality.judge_quality(_set_aside(docs), trusted).select(*READ, "_others", "kept")
    # The row number keeps the cut above the verdict: Spark would otherwise evaluate the whole verdict inside the filter, word by word.
    judged = judged.withColumn("_row", F.monotonically_increasing_id())
    return _put_back(judged.where(F.col("kept") & (F.col("_row") >= 0)), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half. A null or empty text holds nothing toxic and stays."""
    model = toxicity.learn_toxicity(docs, _labels(spark, tables_dir))
    return _put_back(toxicity.score_toxicity(_set_aside(docs), model).where("toxicity < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its 5-word shingles. Texts without words all stay."""
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Documents without a source form one of their own."""
    return _put_back(mixing.repeated(mixing.mix_sources(_set_aside(docs))), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document with its token ids in the vocabulary that TOKENIZER_DIR holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_pieces.encode_documents(docs, word_pieces.read_vocabulary(path))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the whole table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
