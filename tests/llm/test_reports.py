"""Test the three deduplication reports against brute-force SQL over all pairs and windows."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationlake.llm import queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import to_arrow_table, assert_same_rows, run_reference_query, tuples


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample tables plus edge cases and synthetic vectors on both sides of the threshold."""

    def read_sample(name, *columns):
        return tuples(
            pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
        )

    texts = read_sample("documents", "doc_id", "text") + EDGE_CASE_ROWS
    vectors = read_sample("embeddings", "vec_id", "embedding")
    rng = np.random.default_rng(0)
    for i, (_, vector) in enumerate(vectors[:40] * 4):
        noise = rng.normal(0, 0.32 * np.std(vector), len(vector))
        vectors.append((-1 - i, (vector + noise).tolist()))
    vectors += [
        vectors[0],
        (None, vectors[1][1]),
        (9001, None),
        (9002, [0.0]),
        (9003, [math.nan]),
    ]

    data_dir = tmp_path_factory.mktemp("corpus")
    embeddings = to_arrow_table(vectors, "vec_id long, embedding array<float>")
    pq.write_table(
        to_arrow_table(texts, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(embeddings, data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("report", "verdict"),
    [
        (queries.near_duplicate_groups, "kept"),
        (queries.embedding_duplicate_groups, "kept"),
        (queries.repeated_passage_removal, "n_spans"),
    ],
)
def test_report_matches_reference_sql(spark, corpus_dir, report, verdict):
    actual = report(spark, corpus_dir).toArrow()
    expected = run_reference_query(corpus_dir, report.__name__)

    assert len(expected[verdict].unique()) > 1
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
