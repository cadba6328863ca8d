"""The long tables that gather all profile sections and all charts."""

from tradelens.plans import jobs


def values(table, name, part, metric):
    return {r["key"]: r["value"] for r in table if r[name] == part and r["metric"] == metric}


def test_profile_repeats_each_section(spark, small):
    profile = jobs.profile_batch(spark, small).collect()
    clean = jobs.clean_listings(spark, small)
    assert values(profile, "section", "overview", "n_records") == {"": str(clean.count())}
    assert values(profile, "section", "region_distribution", "n") == {
        str(r["region"]): str(r["count"]) for r in clean.groupBy("region").count().collect()}
    assert len({r["section"] for r in profile}) == 11


def test_charts_count_every_listing(spark, small):
    charts = jobs.chart_tables(spark, small).collect()
    clean = jobs.clean_listings(spark, small)
    labelled = clean.where("category_label IS NOT NULL")
    assert values(charts, "chart", "category_distribution", "n") == {
        r["category_label"]: str(r["count"]) for r in labelled.groupBy("category_label").count().collect()}
    bins = values(charts, "chart", "log_price_histogram", "n")
    assert sum(map(int, bins.values())) == labelled.where("price IS NOT NULL").count()
    rates = values(charts, "chart", "response_boxplot", "n")
    assert sum(map(int, rates.values())) == labelled.where("response_rate_pct IS NOT NULL").count()


def test_keyword_estimates_stay_within_their_bound(spark):
    from tradelens.operators.approx import approx_title_keywords
    from tradelens.operators.profile import title_keywords

    rare = [(f"Common{i % 40} rare{i} another{i} third{i}",) for i in range(20_000)]
    often = [(f"common{i % 7} steel",) for i in range(3_000)]
    clean = spark.createDataFrame(rare + often + [(None,), ("",)], "title string").repartition(5)
    total, tracked = 86_000, 4_000
    exact = dict(map(tuple, title_keywords(clean, n=100_000).collect()))
    found = dict(map(tuple, approx_title_keywords(clean, n=8, tracked_words=tracked).collect()))
    assert len(found) == 8 and set(found) == {"steel", *(f"common{i}" for i in range(7))}
    assert all(abs(count - exact[word]) <= 4 / tracked * total for word, count in found.items())
    assert approx_title_keywords(clean.limit(0)).count() == 0


def test_titles_suggest_their_category(spark, medium):
    from tradelens.operators.categories import suggest_categories
    from tradelens.plans import jobs

    found = jobs.fill_missing_categories(spark, medium).collect()
    known = [r.known_category == r.suggested_category for r in found if r.known_category]
    assert len(known) > 100 and sum(known) >= 0.9 * len(known)

    rows = [(1, "Steel  pipe", "Metal"), (2, "steel rod", " metal "), (3, "silk scarf", "cloth"), (4, "STEEL scarf pipe", None),
            (5, "unknown", ""), (10, "Silk", "cloth"), (6, " ", None), (7, None, None)]
    clean = spark.createDataFrame(rows, "seq long, title string, category string")
    assert sorted(map(tuple, suggest_categories(clean).collect()), key=str) == [
        (10, "cloth", "cloth"), (4, None, "metal"), (5, None, "metal")]
    assert {r.suggested_category for r in suggest_categories(clean.where("category IS NULL")).collect()} == {None}


def test_a_query_over_two_views(spark, small):
    from tradelens.plans import jobs

    sql = "SELECT (SELECT sum(total_listings) FROM v_region_summary) AS a, count(*) AS b FROM products WHERE region IS NOT NULL"
    row, = jobs.warehouse_sql(spark, small, sql).collect()
    assert row.a == row.b > 0


def test_one_category_reads_one_partition(spark, small):
    from tradelens.plans import jobs

    files = {file.split("/category=")[1].split("/")[0] for file in jobs.scan_partition_pruned(spark, small).inputFiles()}
    plan = jobs.scan_partition_pruned(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "textile-fabric" in files and "PartitionFilters: [isnotnull(category" in plan
