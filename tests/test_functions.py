"""Column functions on small hand-made rows, including awkward values."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions.ids import hash_id
from tradelens.functions.numbers import coerce_number, parse_price
from tradelens.functions.text import clean_text, fill_and_strip
from tradelens.operators import clean as C
from tradelens.operators.enrich import keyword_query
from tradelens.operators.profile import title_words


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_price(spark):
    values = ["₹1,23,456 / piece", "Rs. 500", "₹1,200 - 1,500 / kg", "2.5 Lakh", "-5", ".5", "10 20",
              "₹१२,५०० / piece", "Get Latest Price", "", None]
    assert one_column(spark, values, parse_price) == [123456.0, 500.0, 1200.0, 2.5, 5.0, 5.0, 1020.0,
                                                      12500.0, None, None, None]


def test_coerce_number(spark):
    values = ["12.0", " 7.5 ", "1e3", "-1", ".5", "NaN", "n/a", "", "since 1998", "1,234", "Infinity", None]
    assert one_column(spark, values, coerce_number) == [12.0, 7.5, 1000.0, -1.0, 0.5, None, None, None,
                                                        None, None, None, None]


def test_clean_text_and_strip(spark):
    values = ["  Heavy\tDuty  Lathe \n", "\x1cX\x1fY\x1e", None, "a  b"]
    assert one_column(spark, values, clean_text) == ["Heavy Duty Lathe", "X Y", "", "a b"]
    assert one_column(spark, [" Goa ", None, "　Pune,  MH "], fill_and_strip) == ["Goa", "", "Pune,  MH"]


def test_hash_id_uses_none_for_null(spark):
    df = spark.createDataFrame([("t", None, "c")], "a string, b string, c string")
    got = df.select(hash_id("a", "b", "c")).first()[0]
    import hashlib
    assert got == hashlib.md5("t|None|c".encode()).hexdigest()[:14]


def test_bands(spark):
    prices = [999.99, 1000.0, 100000.0, 1000000.0, None]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    assert [r[0] for r in df.select(C.price_bucket("p")).collect()] == ["<1K", "1K–10K", "1L–10L", ">10L", None]
    rates = [0.0, 60.0, 80.0, 95.0, 100.5, -1.0, 101.0]
    df = spark.createDataFrame([(r,) for r in rates], "r double")
    assert [r[0] for r in df.select(C.response_tier("r")).collect()] == ["Low", "Medium", "High", "Excellent",
                                                                         "Excellent", None, None]
    years = [0.0, 3.0, 7.0, 15.0, 16.0, -2.0]
    df = spark.createDataFrame([(y,) for y in years], "y double")
    assert [r[0] for r in df.select(C.supplier_maturity("y")).collect()] == [None, "Startup", "Growing",
                                                                            "Established", "Veteran", None]


def test_anomalies_and_ratings(spark):
    df = spark.createDataFrame([(p,) for p in [1.0, 50_000_000.0, 0.99, 0.0, 50_000_001.0, None]], "p double")
    rows = df.select(C.blank_anomaly("p"), C.price_anomaly("p")).collect()
    assert [tuple(r) for r in rows] == [(1.0, False), (50_000_000.0, False), (None, True), (None, True),
                                        (None, True), (None, False)]
    df = spark.createDataFrame([(r,) for r in [0.0, 7.5, 4.3, None]], "r double")
    assert [r[0] for r in df.select(C.clip_rating("r")).collect()] == [1.0, 5.0, 4.3, None]


def test_regions_and_labels(spark):
    states = [" Goa ", "goa", "Sikkim", None, "Madhya Pradesh"]
    got = one_column(spark, states, lambda c: C.sales_region(fill_and_strip(c)))
    assert got == ["West", "Other", "Other", "Other", "Central"]
    cats = ["textile-fabric", "Textile-Fabric", "promo-goods", None]
    assert one_column(spark, cats, C.category_label) == ["Textile & Fabric", "Textile-Fabric", "promo-goods", None]


def test_keyword_query(spark):
    titles = ["Heavy Duty CNC Lathe", "LED Kit", "Pre Shrunk  Canvas", None, "ab Wxyz\tLong-word x",
              "मशीन चालू करें"]
    assert one_column(spark, titles, keyword_query) == ["heavy duty", None, "shrunk canvas", None,
                                                        "wxyz long-word", "मशीन चालू"]


def test_title_words(spark):
    df = spark.createDataFrame([("DC-DC Buck Converter for 600x600",), (None,)], "title string")
    assert [r[0] for r in title_words(df).collect()] == ["buck", "converter", "600x600"]


def test_quality_scores(spark):
    rows = [(1, None, "S", "", None, None, "mock_feed"), (2, None, "S", "Pune", None, None, "search_html")]
    df = spark.createDataFrame(rows, "seq long, price double, supplier string, city string, rating double, "
                                     "response_rate_pct double, source string")
    q = C.quality_score("price", "supplier", "city", "rating", "response_rate_pct", "source")
    assert [r[0] for r in df.orderBy("seq").select(q).collect()] == [40.0, 66.7]


def test_first_per_key_keeps_lowest_seq_and_null_group(spark):
    rows = [(3, "a", "late"), (1, "a", "first"), (2, None, "n1"), (5, None, "n2"), (4, "b", "only")]
    df = spark.createDataFrame(rows, "seq long, id string, v string")
    got = sorted(tuple(r) for r in C.first_per_key(df, "id").collect())
    assert got == [(1, "a", "first"), (2, None, "n1"), (4, "b", "only")]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_first_per_key_ignores_partitioning(spark, partitions):
    rows = [(i, f"k{i % 5}" if i % 7 else None, i * 10) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id string, v long").repartition(partitions)
    got = sorted(((r.id or ""), r.seq) for r in C.first_per_key(df, "id").collect())
    firsts = {}
    for seq, key, _ in rows:
        firsts.setdefault(key, seq)
    assert sorted(((k or ""), s) for k, s in firsts.items()) == got
