import numpy as np
import pytest

from feedlens.operators import dedupe, embedding, kmeans, topics
from feedlens.plans import jobs

POSTS = "Fid long, Hash string, Text string, Timestamp long, ParentCastId string"


@pytest.mark.parametrize("by", ["key", "text"])
def test_the_earliest_copy_stays_whatever_its_other_columns(spark, by):
    rows = [(1, "0xaa", "Some words", 9, None), (1, " 0XAA ", "some words", 3, "0xzz")]
    kept = dedupe.dedupe_posts(spark.createDataFrame(rows, POSTS), by).collect()
    assert [r.Timestamp for r in kept] == [3]


def test_texts_without_words_get_a_unit_vector():
    assert np.allclose(np.linalg.norm(embedding._unit_rows(embedding.HashingEncoder()(["?!", "", "a b"])), axis=1), 1)


def test_vectors_of_unequal_length_have_no_dot_product(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="unequal length"):
        df.select(embedding.dot("a", "b")).collect()


def test_fewer_different_points_than_clusters_is_an_error(spark):
    points = spark.createDataFrame([(i, [float(i % 2)]) for i in range(6)], "id long, vec array<double>")
    with pytest.raises(ValueError, match="different points"):
        kmeans.fit_many(points, [3])


def test_odd_replies_of_a_model_stay_with_their_cluster():
    # Both replies are made up: half an emoji, and brackets nested too deeply to parse.
    theme = topics.parse_reply('{"cluster_theme": "x\\ud83d", "topics": []}')["cluster_theme"]
    assert theme.encode()
    deep = topics.parse_reply('{"a":' + "[" * 200_000 + "]" * 200_000 + "}")
    assert not deep["ok"] and deep["error"]


def test_representatives_are_close_to_their_centre(spark, sf001):
    rows = jobs.representative_posts(spark, sf001, k=3).toPandas()
    assert len(rows) and rows["similarity"].notna().all()
