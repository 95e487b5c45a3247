"""The prefix-filtered similarity join returns exactly what comparing all
pairs would."""

from __future__ import annotations

import os
import random
from difflib import SequenceMatcher
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillage.operators import similarity
from tillage.plans import houses


def brute_force(values, t=0.85):
    out = []
    for a, b in combinations(sorted(set(v for v in values if v is not None)), 2):
        s = SequenceMatcher(None, a, b, autojunk=False).ratio()
        if t <= s < 1:
            out.append([a, b, s])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_towns_equal_brute_force(spark, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    got = spark_rows(houses.similar_values(spark, folder))
    towns = [r.town for r in houses.houses(spark, folder).select("town").distinct().collect()]
    assert_same_rows(got, brute_force(towns), rel=1e-12)
    assert got


def test_odd_strings_equal_brute_force(spark):
    # made-up strings: case variants, trailing spaces, accents, repeats, long runs
    values = ["LONDON", "LONDON ", "London", "LODNON", "LNDON", "LONDONN", "", " ", "a", "ab", "ba",
              "Zürich", "Zurich", "Zürch", "aaaaaaaaaa", "aaaaaaaaab", "abababababab", "babababababa",
              "x" * 250, "x" * 249 + "y", "y" + "x" * 249, None, "MANCHESTER", "MANCHESTRE", "MANCHESTER"]
    df = spark.createDataFrame([(v,) for v in values], "town string")
    got = spark_rows(similarity.similar_values(df, "town"))
    assert_same_rows(got, brute_force(values), rel=1e-12)


def test_few_candidates_among_random_words(spark):
    """Also with misspellings (letters dropped or swapped) planted among the words."""
    rng = random.Random(5)
    words = ["".join(rng.choices(ascii_lowercase, k=rng.randint(5, 13))) for _ in range(1200)]
    for w in words[:300]:
        k = rng.randrange(len(w) - 1)
        words.append(w[:k] + w[k + 1:] if rng.random() < 0.5 else w[:k] + w[k + 1] + w[k] + w[k + 2:])
    df = spark.createDataFrame([(w,) for w in words], "town string")
    values = df.distinct().select(F.col("town").alias("v"), F.length("town").alias("len"))
    n = values.count()
    assert similarity.candidate_pairs(values, 0.85).count() < 0.002 * n * (n - 1) / 2
    assert_same_rows(spark_rows(similarity.similar_values(df, "town")), brute_force(words), rel=1e-12)


def test_plan_has_no_cartesian_product(spark, sf001):
    plan = houses.similar_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# small alphabets make near-duplicates (and exact repeats) likely
_words = st.text(alphabet="abcdeé ", min_size=0, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_words, min_size=0, max_size=25), st.sampled_from([0.6, 0.75, 0.85]))
def test_prefix_filtered_join_equals_brute_force(spark, values, threshold):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = spark_rows(similarity.similar_values(df, "v", threshold))
    assert_same_rows(got, brute_force(values, threshold), rel=1e-12)
