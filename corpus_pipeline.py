"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.

When run as a script, it takes a data directory and an output directory that does not exist yet.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.bpe import build_codec, encode_and_decode
from stationlake.llm.language import filter_by_language_confidence, train_language_model
from stationlake.llm.mixing import mix_sources, repeat_rows, build_cyclic_weights
from stationlake.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from stationlake.llm.queries import read_corpus
from stationlake.llm.rows import pack_rows, unpack_rows
from stationlake.llm.secrets import mask_secrets
from stationlake.session import build_session
from stationlake.sources.publish import is_published, write_if_absent
from stationlake.sources.scratch import scratch_scope, stored_result

MASK = "[SECRET]"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    The model is trained on the documents' own labels but predicts from text alone. Gibberish,
    unseen languages, null texts and texts without letters are dropped. If no document has a label,
    all rows are dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all texts without words."""
    return drop_near_duplicates(
        docs, NearDuplicateConfig(threshold=0.8, shingle_words=5)
    )


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the masked rows. No rows are dropped."""
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return mask_secrets(docs, MASK).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (at most 3x) to match the target source weights.

    The output has about the same word count as the input. Repeated rows keep their ``doc_id``, and
    a null source is treated as a source of its own.
    """
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_rows(
        repeat_rows(mix_sources(packed_df, build_cyclic_weights(docs)).documents)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a round-trip check. Null text is treated as empty."""
    return encode_and_decode(docs, build_codec(docs)).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""

    @stored_result
    def run_stage(docs: DataFrame, stage: Callable[..., DataFrame]) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised mix")
    args, spark = parser.parse_args(), build_session()
    if is_published(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        write_if_absent(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
