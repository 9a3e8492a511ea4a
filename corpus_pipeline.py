"""From raw documents to encoded training data, in five stages.

Each stage is a function of (spark, docs, base_dir). It gets all documents
that the stage before it kept and returns those it keeps, with the columns
of ``documents``; the last one returns their token ids. Between stages the
documents are written as Parquet to the session's shared work folder, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.decontaminate import drop_leaked
from gridpanel.llm.jaccard_join import similar_groups
from gridpanel.llm.pieces import encode_texts
from gridpanel.llm.quality import score, train_on_folder
from gridpanel.llm.secrets import redact_secrets
from gridpanel.llm.texts import read
from gridpanel.session import work_dir

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, does not reject."""
    model = train_on_folder(spark, base_dir)
    scored = score(docs, model, docs.columns, name="__quality")
    return scored.where(F.col("__quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of similar ones; rows are told apart by position, so ids may repeat."""
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    kept = similar_groups(rows, "__row").where(F.col("component_id") == F.col("__row")).select("__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return drop_leaked(docs, read(spark, base_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, checked by decoding them."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
