import time

from pyspark.sql import functions as F

from laborlake.llm.storage import stored


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count()
    again = counts.join(stored(counts, "counts").withColumnRenamed("count", "n"), "key")
    end = time.monotonic() + 20  # Spark removes them in the background
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert again.where("count = n").count() == 100
    assert shuffle_files(spark) - before
