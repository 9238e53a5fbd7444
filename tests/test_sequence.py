"""Previous-row values across range partitions equal a plain per-key window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eyeledger.operators.sequence import with_previous


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_previous_matches_a_per_key_window(spark, parts):
    rng = random.Random(parts)
    # Made-up visits: one heavy client spanning many partitions, several light ones, tied times.
    rows = [("heavy", rng.randint(0, 50), i, f"S{rng.randint(1, 4)}") for i in range(300)]
    rows += [(f"c{k}", rng.randint(0, 50), 1000 + k * 10 + j, f"S{rng.randint(1, 4)}") for k in range(40) for j in range(rng.randint(1, 4))]
    df = spark.createDataFrame(rows, "client string, t int, id int, pos string")
    got = with_previous(df, "client", ["t", "id"], ["pos", "id"], partitions=parts)
    w = Window.partitionBy("client").orderBy("t", "id")
    want = df.select("*", F.lag("pos").over(w).alias("prev_pos"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_next_and_running_count_match_per_key_windows(spark, parts):
    from eyeledger.operators.sequence import with_next_and_count

    rng = random.Random(100 + parts)
    # Made-up rows: one heavy key spanning many partitions, several light ones.
    rows = [("heavy", rng.randint(0, 60), i, rng.random() < 0.4, f"s{i % 5}") for i in range(400)]
    rows += [(f"k{k}", rng.randint(0, 60), 5000 + k * 10 + j, rng.random() < 0.5, f"s{j}") for k in range(30) for j in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "k string, t int, id int, f boolean, s string")
    got = with_next_and_count(df, "k", ["t", "id"], ["s", "id"], "f", partitions=parts)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "*",
        F.lead("s").over(w).alias("next_s"),
        F.lead("id").over(w).alias("next_id"),
        F.sum(F.col("f").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_f"),
    )
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
