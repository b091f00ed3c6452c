"""with_neighbours equals plain lag/lead windows, including a key holding most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from contactflow.operators.sequence import with_neighbours


def test_neighbours_equal_plain_windows(spark):
    rnd = random.Random(7)
    # made-up rows: one key holds most of them, values include NULLs
    rows = [("hot", v, rnd.choice([True, False, None])) for v in range(3000)]
    rows += [(f"k{i}", v, rnd.choice([True, None])) for i in range(200) for v in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "key string, ver long, flag boolean")
    got = with_neighbours(df, "key", "ver", ["flag"], partitions=16)
    w = Window.partitionBy("key").orderBy("ver")
    want = df.select(
        "*",
        F.lag("ver").over(w).alias("prev_ver"),
        F.lag("flag").over(w).alias("prev_flag"),
        F.lead("ver").over(w).alias("next_ver"),
        F.lead("flag").over(w).alias("next_flag"),
    )
    cols = ["key", "ver", "flag", "prev_ver", "prev_flag", "next_ver", "next_flag"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)
