"""Round trips through the CSV and landed JSON Lines formats with awkward values."""

import datetime as dt

# Made-up text chosen to stress quoting: commas, quotes, line breaks, no-break and padded spaces.
AWKWARD = ['a, "quoted" value', "line\nbreak\r\nmore", "no break", "1K–10K", "मशीन", "", None, "  padded  ", "\\N", "\\\\N", "\\"]


def test_export_without_the_partition_column_is_flat(spark, small, tmp_path):
    from tradelens.plans import jobs

    root = str(tmp_path)
    clean = sorted(map(str, jobs.clean_listings(spark, small).collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.flat_parquet_export(spark, small, export_dir=root).collect())) == clean
    assert not (tmp_path / "lake").exists()
    jobs.flat_parquet_export(spark, small, "category", root)
    assert (tmp_path / "lake").exists()
    assert spark.read.parquet(f"{root}/flat").count() == len(clean)
