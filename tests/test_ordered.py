"""Running totals over ranges: one group with most rows, NULL groups, many small batches."""

import random

from shoplake.operators.ordered import running_sums, with_row_number


def test_hot_group_spreads_and_batches_carry_over(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot"] * 8 + ["b", None]), rnd.randint(0, 3), rnd.choice([1, 2, None]))
            for i in range(700)]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, v INT, w INT")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = running_sums(df, ["v", "id"], {"below": df.w}, groups=["g"], n_buckets=5,
                             inclusive=False, next_value="after", totals_suffix="_all").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(rows)
    got = {r.id: (r.below, r.after, r.below_all) for r in found}
    for group in ("hot", "b", None):
        own = sorted((v, i, w or 0) for i, g, v, w in rows if g == group)
        total = 0
        for at, (v, i, w) in enumerate(own):
            after = own[at + 1][0] if at + 1 < len(own) else None
            assert got[i] == (total, after, sum(x[2] for x in own))
            total += w


def test_rows_of_a_hot_group_are_numbered_by_several_tasks(spark):
    df = spark.range(20_000).selectExpr("id", "1 AS g")
    numbered = with_row_number(df, ["id"], groups=["g"], n_buckets=8)
    assert numbered.where("row_number != id + 1").count() == 0
    assert len({f.rsplit("/", 1)[-1] for f in numbered.inputFiles()}) == 8
