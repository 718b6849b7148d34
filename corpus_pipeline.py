"""The corpus pipeline: from raw documents to clean, tokenized training text.

Each stage takes the documents that its predecessor kept. ``run`` writes what a
stage returns to the checkpoint folder and reads it back for the next one, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetmart.llm import decontamination, privacy, similar, text, tokens, toxicity
from fleetmart.session import shared_dir

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near_duplicates", similar.drop_similar),
    ("decontamination", decontamination.drop_leaks),
    ("private_data", privacy.redact_private),
    ("tokens", tokens.add_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` that pass all stages, redacted and with their token ids."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = text.documents(spark, source_dir)
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
