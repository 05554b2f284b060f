"""Staged tables whose rows are large."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logmill.sinks.staging import stage


def test_row_groups_of_large_values_stay_small(spark, tmp_path):
    digits = F.expr("concat_ws('', transform(sequence(1, 4000), i -> sha2(concat(id, ' ', i), 512)))")
    rows = spark.range(0, 90, 1, 1).select("id", digits.alias("value"))
    staged = stage(rows, "large", str(tmp_path / "large"), large_values=True)
    assert staged.exceptAll(rows).isEmpty() and staged.count() == 90
    file = pq.ParquetFile(next((tmp_path / "large").glob("*.parquet")))
    groups = [file.metadata.row_group(i) for i in range(file.num_row_groups)]
    assert max(g.total_byte_size for g in groups) < 2 ** 25 < sum(g.total_byte_size for g in groups)
