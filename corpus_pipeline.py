"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, folder)`` and works on everything its
predecessor kept.  All but the last return the columns of ``documents``.  Their
output is written as Parquet between stages, so a lost executor costs no more
than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.mixing import mix_corpus
from tidemark.llm.near_duplicates import keep_first_of_near_duplicates
from tidemark.llm.credentials import mask_secrets
from tidemark.llm.toxicity import drop_toxic
from tidemark.session import new_run_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return how much of each remaining document the mix takes."""
    out = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
