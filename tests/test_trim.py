"""Trimming: every Unicode white space goes from both edges, and none from inside."""

from pyspark.sql import functions as F

from motorframe.functions.text import WHITE_SPACE, trim_ws


def test_all_white_space_is_trimmed_by_looking_at_the_edges_only(spark):
    inside = f"a{WHITE_SPACE}b"
    texts = [WHITE_SPACE + inside + WHITE_SPACE, WHITE_SPACE, "", None, "​x​"]  # a zero-width space is no white space
    trimmed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", trim_ws(F.col("t")).alias("t"))
    assert [r.t for r in trimmed.orderBy("i").collect()] == [inside, "", "", None, "​x​"]
    assert "regexp" not in trimmed._jdf.queryExecution().optimizedPlan().toString()


def test_the_list_holds_every_white_space_of_unicode(spark):
    points = spark.range(1, 0x3100).select(F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    found = {r.c for r in points.where(F.col("c").rlike(r"(?U)^\s$")).collect()}
    assert found == set(WHITE_SPACE)
