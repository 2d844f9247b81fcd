"""Queries that run each operator on the tables in a data directory, given ``(spark, data_dir)``.

These are audit reports with one row per document or vector. Large outputs such as token ids are
reduced to counts and digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.bpe import build_codec, encode_and_decode
from stationlake.llm.embedding_duplicates import find_embedding_duplicates
from stationlake.llm.language import identify_languages, train_language_model
from stationlake.llm.mixing import mix_sources, build_cyclic_weights, word_count
from stationlake.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from stationlake.llm.quality import score_quality, train_quality_model
from stationlake.llm.repeated_passages import remove_repeated_passages
from stationlake.llm.rows import row_key
from stationlake.llm.secrets import RANDOM_KIND, RULES, scan_secrets
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import literal_table, table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read_corpus(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    documents = read_corpus(spark, data_dir)
    return encode_and_decode(documents, build_codec(documents)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at a shingle Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), NearDuplicateConfig(threshold=0.85)
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count and near-duplicate group at a cosine threshold of 0.95."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, counts and a pattern-match digest."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, RULES),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    weights = train_quality_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return score_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    documents = read_corpus(spark, data_dir)
    doc_sizes = materialise(
        documents.select(row_key().alias("key"), "source", word_count().alias("size"))
    )
    mix = mix_sources(
        doc_sizes,
        build_cyclic_weights(doc_sizes),
        size=F.col("size"),
        identity=F.col("key"),
    )
    source_targets = literal_table(
        spark,
        [
            dict(name=source, source_size=mix.sizes[source], target=target)
            for source, target in mix.targets.items()
        ],
        "name string, source_size long, target double",
    )
    return mix.documents.join(
        F.broadcast(source_targets), F.col("source").eqNullSafe(F.col("name"))
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of repeats of 200+ bytes, and a digest of the remaining text."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeated_passages(documents, window=200).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
