import math
import os
import tempfile

import pandas as pd
from cartwise.plans import profiling as plan

# Made-up CSV content for the test: numbers in several notations, blanks,
# missing-value markers, a quoted line break and an empty file.
CSV_A = 'id,amount,note\n1, 7.0 ,hello\n2,1e3,"two\nlines"\n3,NaN,\n4,-0.5,NA\n5,abc,hello\n6,inf,x y\n'
CSV_B = "k\nb\na\nb\nc\n\n"


def _folder():
    d = tempfile.mkdtemp(prefix="profile-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(CSV_A)
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write(CSV_B)
    open(os.path.join(d, "empty.csv"), "w").close()
    with open(os.path.join(d, "ignored.txt"), "w") as f:
        f.write("x\n1\n")
    return d


def test_sample_rows_uniform_and_reproducible(spark, sf001):
    s1 = plan.sample_rows(spark, sf001)
    rows = s1.collect()
    assert len(rows) == 1000
    assert rows[0].rows_seen == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert sorted(rows) == sorted(plan.sample_rows(spark, sf001).collect())
    other = plan.sample_rows(spark, sf001, seed=7).collect()
    assert sorted(rows) != sorted(other)


def test_column_quantiles_rank_error(spark, sf001):
    from cartwise.plans.basket import BasketData
    got = plan.column_quantiles_approx(spark, sf001).collect()
    assert len(got) == 15
    b = BasketData.read(spark, sf001)
    orders = b.orders.toPandas()
    for r in got:
        if r.table_name != "orders":
            continue
        vals = orders[r.column].dropna().astype(float)
        n = len(vals)
        assert r.n == n
        assert (vals <= r.value).sum() >= (r.q - 0.01) * n
        assert (vals >= r.value).sum() >= (1 - r.q - 0.01) * n
