"""The listing results restated as DuckDB SQL over the stored tables.

Each constant is one statement over the tables registered as views under their own
names (listings_raw, service_responses, keyword_lookups, supplier_dim, product_fact,
load_runs). They are written from the definitions of the results, independently of the
Spark code, and the tests compare each Spark job with its statement.
"""

from tradelens import defaults as D

WS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(x):
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _num(x):
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _parse(x):
    t = f"translate(replace(replace({x}, ',', ''), ' ', ''), '०१२३४५६७८९', '0123456789')"
    m = f"regexp_extract({t}, '([0-9]+(\\.[0-9]+)?)', 1)"
    return f"(CASE WHEN {m} <> '' THEN TRY_CAST({m} AS DOUBLE) END)"


def _fill_strip(x):
    return _strip(f"coalesce({x}, '')")


def _hash(*parts):
    joined = " || '|' || ".join(f"coalesce({p}, 'None')" for p in parts)
    return f"substr(md5({joined}), 1, 14)"


def _r(x, d):
    return f"(round(({x}) * {10 ** d}.0) / {10 ** d}.0)"


def _m(x, d):
    """Mean of ``x`` rounded half away from zero to ``d`` decimals, in exact integer arithmetic."""
    total = f"sum(CAST(CAST({x} AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT))"
    n = f"count({x})"
    q = f"sign({total}) * ((2 * abs({total}) * {10 ** d} + {n} * 1000000000) // (2 * {n} * 1000000000))"
    return f"(CASE WHEN {n} > 0 THEN CAST({q} AS DOUBLE) / {10 ** d}.0 END)"


def _case_map(x, mapping, default):
    whens = " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {default} END)"


_REGION_OF = {s: r for r, states in D.REGION_STATES.items() for s in states}
_LABEL = D.CATEGORY_LABELS


def _bands_left(x, bands):
    parts = []
    for label, lo, hi in bands:
        cond = f"{x} >= {lo}" + (f" AND {x} < {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"(CASE {' '.join(parts)} END)"


def _bands_right(x, bands):
    parts = []
    for label, lo, hi in bands:
        cond = f"{x} > {lo}" + (f" AND {x} <= {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"(CASE {' '.join(parts)} END)"


def _words(title):
    return (f"list_filter(regexp_split_to_array(lower({title}), '{WS}+'), "
            f"lambda w: length(w) > 3)")


def _query(title):
    w = _words(title)
    return f"(CASE WHEN len({w}) > 0 THEN array_to_string(list_slice({w}, 1, 2), ' ') END)"


KEYWORD_ANSWERS = f"""
SELECT query,
  coalesce(CASE WHEN json_type(jp) = 'ARRAY' THEN array_to_string(list_filter(list_transform(
      json_extract(jp, '$[*]'), lambda x: json_extract_string(x, '$.word')), lambda w: w IS NOT NULL), ', ') END, '')
    AS related_keywords
FROM (
  SELECT query, CASE WHEN json_valid(payload) THEN payload END AS jp,
    row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, payload DESC NULLS LAST) AS rn
  FROM keyword_lookups) WHERE rn = 1
"""

LATEST_RESPONSES = """
SELECT batch_id, service, CASE WHEN json_valid(body) THEN body END AS jb FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, service ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM service_responses WHERE service IN ('fx', 'geo')) WHERE rn = 1
"""


def _rate(code, fallback):
    path = f"'$.rates.{code}'"
    return (f"coalesce(CASE WHEN ok AND json_type(jb, {path}) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(jb, {path}) AS DOUBLE) END, {fallback})")


FX_RATES = f"""
SELECT batch_id, {_rate('USD', D.FALLBACK_USD_RATE)} AS usd_rate, {_rate('EUR', D.FALLBACK_EUR_RATE)} AS eur_rate,
  ok AS from_service
FROM (SELECT batch_id, jb, coalesce(json_type(jb) = 'OBJECT' AND json_extract_string(jb, '$.result') = 'success', false) AS ok
      FROM ({LATEST_RESPONSES}) WHERE service = 'fx')
"""

COUNTRY = f"""
SELECT batch_id,
  coalesce(CASE WHEN first_type = 'OBJECT' THEN json_extract_string(first, '$.region') END, '{D.FALLBACK_COUNTRY_REGION}') AS country_region,
  coalesce(CASE WHEN first_type = 'OBJECT' THEN json_extract_string(first, '$.subregion') END, '{D.FALLBACK_COUNTRY_SUBREGION}') AS country_subregion
FROM (SELECT batch_id, first, json_type(first) AS first_type FROM (
  SELECT batch_id, CASE WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0 THEN json_extract(jb, '$[0]') END AS first
  FROM ({LATEST_RESPONSES}) WHERE service = 'geo'))
"""

ENRICH_LISTINGS = f"""
SELECT r.*,
  {_r(f"{_num('r.price')} * coalesce(fx.usd_rate, {D.FALLBACK_USD_RATE})", 2)} AS price_usd,
  {_r(f"{_num('r.price')} * coalesce(fx.eur_rate, {D.FALLBACK_EUR_RATE})", 2)} AS price_eur,
  coalesce(kw.related_keywords, '') AS related_keywords,
  coalesce(g.country_region, '{D.FALLBACK_COUNTRY_REGION}') AS country_region,
  coalesce(g.country_subregion, '{D.FALLBACK_COUNTRY_SUBREGION}') AS country_subregion
FROM listings_raw r
LEFT JOIN ({FX_RATES}) fx ON fx.batch_id = r.batch_id
LEFT JOIN ({COUNTRY}) g ON g.batch_id = r.batch_id
LEFT JOIN ({KEYWORD_ANSWERS}) kw ON kw.query = {_query('r.title')}
"""


def _clean_from(enriched, partition):
    price = f"coalesce({_num('price')}, {_parse('price_raw')})"
    return f"""
SELECT seq, batch_id, id, title, category, coalesce({_case_map('category', _LABEL, 'NULL')}, category) AS category_label,
  price_raw,
  CASE WHEN rp < {D.PRICE_MIN} OR rp > {D.PRICE_MAX} THEN NULL ELSE rp END AS price,
  coalesce(rp < {D.PRICE_MIN} OR rp > {D.PRICE_MAX}, false) AS price_anomaly,
  coalesce(currency, 'INR') AS currency, unit, moq, supplier, city, state, location,
  {_case_map('state', _REGION_OF, "'Other'")} AS region,
  CASE WHEN rating_n < 1 THEN 1.0 WHEN rating_n > 5 THEN 5.0 ELSE rating_n END AS rating,
  rate AS response_rate_pct, {_bands_left('rate', D.RESPONSE_TIERS)} AS response_tier,
  response_time, certification, years AS years_in_business,
  {_bands_right('years', D.MATURITY_BANDS)} AS supplier_maturity,
  listed_date, source, url, price_usd, price_eur, related_keywords, country_region, country_subregion,
  {_bands_left(f"CASE WHEN rp < {D.PRICE_MIN} OR rp > {D.PRICE_MAX} THEN NULL ELSE rp END", D.PRICE_BANDS)} AS price_bucket,
  {_r(f'''100.0 * ((CASE WHEN rp IS NULL OR rp < {D.PRICE_MIN} OR rp > {D.PRICE_MAX} THEN 0 ELSE 1 END)
      + (supplier IS NOT NULL)::INT + 1
      + CASE WHEN coalesce(source = 'search_html', false) THEN 0 ELSE (rating_n IS NOT NULL)::INT + (rate IS NOT NULL)::INT END)
      / CASE WHEN coalesce(source = 'search_html', false) THEN 3 ELSE 5 END''', 1)} AS quality_score,
  '{D.SCHEMA_VERSION}' AS schema_version
FROM (
  SELECT * EXCLUDE (city, state, location),
    {price} AS rp,
    {_fill_strip('city')} AS city, {_fill_strip('state')} AS state, {_fill_strip('location')} AS location,
    {_num('rating')} AS rating_n, {_num('response_rate_pct')} AS rate, {_num('years_in_business')} AS years
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY seq) AS rn__ FROM ({enriched})) WHERE rn__ = 1)
)
"""


CLEAN_LISTINGS = _clean_from(ENRICH_LISTINGS, "id")


def _with_clean(body):
    return f"WITH clean AS ({CLEAN_LISTINGS})\n{body}"


DEDUP_LISTINGS = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM listings_raw) WHERE rn = 1
"""

PARSE_PRICES = f"SELECT seq, price_raw, {_parse('price_raw')} AS parsed_price FROM listings_raw"
CLEAN_TEXT = f"""SELECT seq, regexp_replace(regexp_replace(coalesce(title, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS title_clean
FROM listings_raw"""
LISTING_IDS = f"""
SELECT seq, cid AS computed_id, coalesce(cid = id, false) AS matches FROM (
  SELECT seq, id, CASE WHEN source = 'search_html' THEN {_hash('title', 'supplier', 'category')}
    ELSE {_hash('title', 'supplier', 'city')} END AS cid FROM listings_raw)
"""
REPAIR_PRICES = f"""SELECT seq, coalesce({_num('price')}, {_parse('price_raw')}) AS price, {_num('price')} IS NULL AS repaired
FROM listings_raw"""
FLAG_PRICE_ANOMALIES = f"""
SELECT seq, CASE WHEN p < 1 OR p > 50000000 THEN NULL ELSE p END AS price, coalesce(p < 1 OR p > 50000000, false) AS price_anomaly
FROM (SELECT seq, coalesce({_num('price')}, {_parse('price_raw')}) AS p FROM listings_raw)
"""
LABEL_CATEGORIES = f"SELECT seq, coalesce({_case_map('category', _LABEL, 'NULL')}, category) AS category_label FROM listings_raw"
NORMALIZE_LOCATIONS = f"""SELECT seq, {_fill_strip('city')} AS city, {_fill_strip('state')} AS state,
  {_fill_strip('location')} AS location FROM listings_raw"""
MAP_REGIONS = f"SELECT seq, {_case_map(_fill_strip('state'), _REGION_OF, chr(39) + 'Other' + chr(39))} AS region FROM listings_raw"
PRICE_BUCKETS = f"""
SELECT seq, p AS price, {_bands_left('p', D.PRICE_BANDS)} AS price_bucket FROM (
  SELECT seq, CASE WHEN q < 1 OR q > 50000000 THEN NULL ELSE q END AS p
  FROM (SELECT seq, coalesce({_num('price')}, {_parse('price_raw')}) AS q FROM listings_raw))
"""
RESPONSE_TIERS = f"""SELECT seq, r AS response_rate_pct, {_bands_left('r', D.RESPONSE_TIERS)} AS response_tier
FROM (SELECT seq, {_num('response_rate_pct')} AS r FROM listings_raw)"""
CLIP_RATINGS = f"""SELECT seq, CASE WHEN r < 1 THEN 1.0 WHEN r > 5 THEN 5.0 ELSE r END AS rating
FROM (SELECT seq, {_num('rating')} AS r FROM listings_raw)"""
SUPPLIER_MATURITY = f"""SELECT seq, y AS years_in_business, {_bands_right('y', D.MATURITY_BANDS)} AS supplier_maturity
FROM (SELECT seq, {_num('years_in_business')} AS y FROM listings_raw)"""
QUALITY_SCORES = f"""SELECT seq, quality_score FROM ({_clean_from('SELECT *, NULL AS price_usd, NULL AS price_eur, NULL AS related_keywords, NULL AS country_region, NULL AS country_subregion FROM listings_raw', 'seq')})"""
KEYWORD_QUERIES = f"SELECT seq, {_query('title')} AS query FROM listings_raw"
RELATED_KEYWORDS = f"""SELECT r.seq, {_query('r.title')} AS query, coalesce(kw.related_keywords, '') AS related_keywords
FROM listings_raw r LEFT JOIN ({KEYWORD_ANSWERS}) kw ON kw.query = {_query('r.title')}"""
RESOLVE_FX_RATES = f"""
SELECT b.batch_id, coalesce(usd_rate, {D.FALLBACK_USD_RATE}) AS usd_rate, coalesce(eur_rate, {D.FALLBACK_EUR_RATE}) AS eur_rate,
  coalesce(from_service, false) AS from_service
FROM (SELECT DISTINCT batch_id FROM listings_raw) b LEFT JOIN ({FX_RATES}) fx ON fx.batch_id = b.batch_id
"""
COUNTRY_CONTEXT = f"""
SELECT b.batch_id, coalesce(country_region, '{D.FALLBACK_COUNTRY_REGION}') AS country_region,
  coalesce(country_subregion, '{D.FALLBACK_COUNTRY_SUBREGION}') AS country_subregion
FROM (SELECT DISTINCT batch_id FROM listings_raw) b LEFT JOIN ({COUNTRY}) g ON g.batch_id = b.batch_id
"""
CONVERT_PRICES = f"SELECT seq, price_usd, price_eur FROM ({ENRICH_LISTINGS})"

TRANSFORM_METRICS = _with_clean(f"""
SELECT (SELECT count(*) FROM listings_raw) AS rows_in,
  (SELECT count(*) FROM listings_raw) - count(*) AS duplicates_removed, count(*) AS rows_out,
  {_r('100.0 * count(price) / count(*)', 1)} AS priced_pct, {_m('quality_score', 1)} AS avg_quality
FROM clean""")

DATASET_OVERVIEW = _with_clean("""
SELECT count(*) AS n_records, 33 AS n_columns, count(DISTINCT category_label) AS n_categories,
  count(DISTINCT supplier) AS n_suppliers, count(DISTINCT city) AS n_cities FROM clean""")

_PROFILED = ["id", "title", "category", "category_label", "price_raw", "price", "price_anomaly", "currency", "unit",
             "moq", "supplier", "city", "state", "location", "region", "rating", "response_rate_pct",
             "response_tier", "response_time", "certification", "years_in_business", "supplier_maturity",
             "listed_date", "source", "url", "price_usd", "price_eur", "related_keywords", "country_region",
             "country_subregion", "price_bucket", "quality_score", "schema_version"]

MISSING_VALUES = _with_clean(
    "SELECT column_name, missing_pct FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_r(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)', 2)} AS missing_pct FROM clean"
        for c in _PROFILED) + ") WHERE missing_pct > 0 ORDER BY missing_pct DESC, column_name")

PRICE_STATISTICS = _with_clean(f"""
SELECT count(price) AS count, {_m('price', 2)} AS mean, {_r('stddev_samp(price)', 2)} AS std,
  {_r('min(price)', 2)} AS min, {_r('quantile_cont(price, 0.1)', 2)} AS p10, {_r('quantile_cont(price, 0.25)', 2)} AS p25,
  {_r('quantile_cont(price, 0.5)', 2)} AS p50, {_r('quantile_cont(price, 0.75)', 2)} AS p75,
  {_r('quantile_cont(price, 0.9)', 2)} AS p90, {_r('max(price)', 2)} AS max FROM clean""")

PRICE_BY_CATEGORY = _with_clean(f"""
SELECT category_label, count(price) AS price_count, {_m('price', 2)} AS mean_price,
  {_r('median(price)', 2)} AS median_price, {_r('min(price)', 2)} AS min_price, {_r('max(price)', 2)} AS max_price
FROM clean WHERE category_label IS NOT NULL GROUP BY category_label""")

USD_BY_CATEGORY = _with_clean(f"""
SELECT category_label, {_m('price_usd', 4)} AS mean_usd, {_r('median(price_usd)', 4)} AS median_usd
FROM clean WHERE category_label IS NOT NULL GROUP BY category_label""")

KEYWORD_COVERAGE = _with_clean(f"""
SELECT category_label, count(*) AS listings,
  count(*) FILTER (WHERE coalesce(related_keywords, '') <> '') AS with_keywords,
  {_r("100.0 * count(*) FILTER (WHERE coalesce(related_keywords, '') <> '') / count(*)", 1)} AS keyword_pct,
  count(*) FILTER (WHERE q IS NULL) AS no_query,
  count(*) FILTER (WHERE q IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keyword_lookups k WHERE k.query = q)) AS unanswered
FROM (SELECT category_label, related_keywords, {_query('title')} AS q FROM clean)
WHERE category_label IS NOT NULL GROUP BY category_label""")

CATEGORY_QUALITY_GAPS = _with_clean("\nUNION ALL\n".join(f"""
SELECT category_label, '{field}' AS field, count(*) AS listings, count(*) - count({field}) AS missing,
  {_r(f"100.0 * (count(*) - count({field})) / count(*)", 2)} AS missing_pct
FROM clean WHERE category_label IS NOT NULL GROUP BY category_label"""
    for field in ("price", "supplier", "city", "rating", "response_rate_pct")))

KEYWORD_SAMPLE = _with_clean("""
SELECT seq, title, related_keywords FROM clean WHERE related_keywords IS NOT NULL AND related_keywords <> ''
ORDER BY seq LIMIT 10""")

REGION_DISTRIBUTION = _with_clean(f"""
SELECT region, count(*) AS n, {_r('100.0 * count(*) / (SELECT count(*) FROM clean)', 1)} AS pct
FROM clean GROUP BY region ORDER BY n DESC, region""")

TOP_CITIES = _with_clean("""
SELECT city, count(*) AS n FROM clean WHERE city <> '' GROUP BY city ORDER BY n DESC, city LIMIT 15""")

_STOP = ", ".join(f"'{w}'" for w in D.STOP_WORDS)
_TITLE_WORDS = f"""
SELECT word FROM (SELECT unnest(string_split(regexp_replace(lower(title), '[^a-z0-9 ]', ' ', 'g'), ' ')) AS word
  FROM clean WHERE title IS NOT NULL) WHERE length(word) >= 3 AND word NOT IN ({_STOP})"""

TITLE_KEYWORDS = _with_clean(f"SELECT word, count(*) AS n FROM ({_TITLE_WORDS}) GROUP BY word ORDER BY n DESC, word LIMIT 30")

QUALITY_STATISTICS = _with_clean(f"""
SELECT count(quality_score) AS count, {_m('quality_score', 1)} AS mean, {_r('stddev_samp(quality_score)', 1)} AS std,
  {_r('min(quality_score)', 1)} AS min, {_r('quantile_cont(quality_score, 0.25)', 1)} AS p25,
  {_r('quantile_cont(quality_score, 0.5)', 1)} AS p50, {_r('quantile_cont(quality_score, 0.75)', 1)} AS p75,
  {_r('max(quality_score)', 1)} AS max, count(*) FILTER (WHERE price_anomaly) AS anomalies FROM clean""")

BATCH_SUMMARY = _with_clean(f"""
SELECT count(*) AS n_records, count(DISTINCT category_label) AS n_categories, count(DISTINCT supplier) AS n_suppliers,
  {_r('100.0 * count(price) / count(*)', 1)} AS price_coverage_pct, {_m('quality_score', 1)} AS avg_quality_score,
  true AS api_enriched FROM clean""")

CATEGORY_DISTRIBUTION = _with_clean("""
SELECT category_label, count(*) AS n FROM clean WHERE category_label IS NOT NULL GROUP BY category_label
ORDER BY n DESC, category_label""")


def _histogram(value, bins, where, groups):
    g = ", ".join(groups)
    gsel = (g + ", ") if groups else ""
    on = " AND ".join(f"v.{c} = r.{c}" for c in groups) or "true"
    bin_on = " AND ".join(f"b.{c} = c.{c}" for c in groups)
    bin_on = (bin_on + " AND ") if bin_on else ""
    rsel = ", ".join(f"r.{c}" for c in groups)
    rsel = (rsel + ", ") if rsel else ""
    bsel = ", ".join(f"b.{c}" for c in groups)
    bsel = (bsel + ", ") if bsel else ""
    return f"""
vals AS (SELECT {gsel}{value} AS v FROM clean WHERE {where}),
rng0 AS (SELECT {gsel}min(v) AS mn, max(v) AS mx FROM vals {'GROUP BY ' + g if groups else ''}),
rng AS (SELECT {gsel}CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS f, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS l,
  (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / {bins}.0 AS step FROM rng0),
idx0 AS (SELECT {rsel}v.v, r.f, r.l, r.step,
  least(CAST(floor(((v.v - r.f) / (r.l - r.f)) * {bins}.0) AS BIGINT), {bins - 1}) AS i FROM vals v JOIN rng r ON {on}),
idx1 AS (SELECT *, CASE WHEN v < i * step + f THEN i - 1 ELSE i END AS j FROM idx0),
idx2 AS (SELECT *, CASE WHEN v >= (CASE WHEN j + 1 >= {bins} THEN l ELSE (j + 1) * step + f END) AND j <> {bins - 1}
  THEN j + 1 ELSE j END AS k FROM idx1),
counts AS (SELECT {gsel}k + 1 AS bin, count(*) AS n FROM idx2 GROUP BY {gsel}k),
bins AS (SELECT {rsel}b.bin, r.f, r.l, r.step FROM rng r, (SELECT range AS bin FROM range(1, {bins + 1})) b),
hist AS (SELECT {bsel}CAST(b.bin AS INTEGER) AS bin, (b.bin - 1) * b.step + b.f AS lo,
  CASE WHEN b.bin >= {bins} THEN b.l ELSE b.bin * b.step + b.f END AS hi, coalesce(c.n, 0) AS n
  FROM bins b LEFT JOIN counts c ON {bin_on}b.bin = c.bin)"""


LOG_PRICE_HISTOGRAM = f"""WITH clean AS ({CLEAN_LISTINGS}),
{_histogram('log10(price + 1)', 25, 'price IS NOT NULL AND category_label IS NOT NULL', ['category_label'])}
SELECT category_label, bin, lo, hi, n FROM hist"""

RATING_HISTOGRAM = f"""WITH clean AS ({CLEAN_LISTINGS}),
{_histogram('rating', 20, 'rating IS NOT NULL', [])}
SELECT bin, lo, hi, n, (SELECT {_m('rating', 2)} FROM clean) AS mean_rating FROM hist"""

QUALITY_HISTOGRAM = f"""WITH clean AS ({CLEAN_LISTINGS}),
{_histogram('quality_score', 20, 'quality_score IS NOT NULL', [])}
SELECT bin, lo, hi, n, (SELECT {_m('quality_score', 1)} FROM clean) AS mean_quality FROM hist"""

PRICE_BUCKET_CROSSTAB = _with_clean("""
SELECT category_label,
  count(*) FILTER (WHERE price_bucket = '<1K') AS lt_1k, count(*) FILTER (WHERE price_bucket = '1K–10K') AS k1_10k,
  count(*) FILTER (WHERE price_bucket = '10K–1L') AS k10_1l, count(*) FILTER (WHERE price_bucket = '1L–10L') AS l1_10l,
  count(*) FILTER (WHERE price_bucket = '>10L') AS gt_10l
FROM clean WHERE category_label IS NOT NULL AND price_bucket IS NOT NULL GROUP BY category_label""")

RESPONSE_BOXPLOT = _with_clean("""
, v AS (SELECT category_label, response_rate_pct AS x FROM clean WHERE category_label IS NOT NULL AND response_rate_pct IS NOT NULL),
b AS (SELECT category_label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY category_label),
w AS (SELECT b.category_label, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi FROM v JOIN b USING (category_label) GROUP BY b.category_label)
SELECT b.category_label, n, q1, median, q3, whisker_lo, whisker_hi,
  (SELECT count(*) FROM v WHERE v.category_label = b.category_label AND (x < whisker_lo OR x > whisker_hi)) AS n_outliers
FROM b JOIN w USING (category_label)""").replace("\n, v AS", ", v AS")

MISSING_SEVERITY = _with_clean(
    "SELECT column_name, missing_pct, CASE WHEN missing_pct > 20 THEN 'high' WHEN missing_pct > 10 THEN 'medium' ELSE 'low' END AS level FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct FROM clean"
        for c in ["price", "rating", "response_rate_pct", "years_in_business", "city", "price_usd"])
    + ") WHERE missing_pct > 0 ORDER BY missing_pct DESC, column_name")

PRICE_VS_RATING = _with_clean("""
SELECT seq, category_label, log10(price + 1) AS log_price, rating FROM clean
WHERE price IS NOT NULL AND rating IS NOT NULL AND category_label IS NOT NULL""")

MATURITY_BREAKDOWN = _with_clean("""
SELECT coalesce(supplier_maturity, 'Unknown') AS supplier_maturity, count(*) AS n FROM clean
GROUP BY 1 ORDER BY n DESC, supplier_maturity""")

MEDIAN_USD_RANKING = _with_clean("""
SELECT category_label, median(price_usd) AS median_usd FROM clean
WHERE category_label IS NOT NULL AND price_usd IS NOT NULL GROUP BY category_label ORDER BY median_usd, category_label""")

SUPPLIER_DIMENSION = _with_clean(f"""
SELECT {_hash('supplier')} AS supplier_id, supplier AS name, city, state, region, rating, response_rate_pct,
  CAST(round(years_in_business) AS INTEGER) AS years_in_business, supplier_maturity, certification,
  DATE '2027-01-01' AS first_seen, DATE '2027-01-01' AS last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY supplier ORDER BY seq) AS rn FROM clean WHERE supplier IS NOT NULL)
WHERE rn = 1""")

_SUPPLIER_COLS = ["supplier_id", "name", "city", "state", "region", "rating", "response_rate_pct",
                  "years_in_business", "supplier_maturity", "certification", "first_seen", "last_seen"]


def _upsert_suppliers(new):
    cols = []
    for c in _SUPPLIER_COLS:
        if c == "supplier_id":
            expr = "coalesce(s.supplier_id, n.supplier_id)"
        elif c == "last_seen":
            expr = "CASE WHEN n.supplier_id IS NULL THEN s.last_seen ELSE n.last_seen END"
        elif c in ("rating", "response_rate_pct"):
            expr = f"CASE WHEN s.supplier_id IS NULL THEN n.{c} WHEN n.supplier_id IS NULL THEN s.{c} ELSE coalesce(n.{c}, s.{c}) END"
        else:
            expr = f"CASE WHEN s.supplier_id IS NULL THEN n.{c} ELSE s.{c} END"
        cols.append(f"{expr} AS {c}")
    return f"SELECT {', '.join(cols)} FROM supplier_dim s FULL OUTER JOIN ({new}) n ON s.supplier_id = n.supplier_id"


UPSERT_SUPPLIERS = _upsert_suppliers(SUPPLIER_DIMENSION)

_PRODUCT_COLS = ["id", "title", "category", "category_label", "price", "price_usd", "price_eur", "price_raw",
                 "price_bucket", "price_anomaly", "currency", "unit", "moq", "supplier_id", "location", "city",
                 "state", "region", "rating", "response_rate_pct", "response_tier", "related_keywords",
                 "country_region", "country_subregion", "certification", "listed_date", "url", "source",
                 "quality_score", "schema_version", "ingested_at"]

BUILD_PRODUCT_FACT = _with_clean(f"""
SELECT {', '.join(
    f"{_hash('supplier')} AS supplier_id" if c == 'supplier_id'
    else "CASE WHEN regexp_matches(listed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(listed_date AS DATE) END AS listed_date" if c == 'listed_date'
    else "TIMESTAMP '2027-01-01 00:00:00' AS ingested_at" if c == 'ingested_at'
    else c for c in _PRODUCT_COLS)}
FROM clean WHERE id IS NOT NULL AND title IS NOT NULL""")


def _upsert_products(new):
    cols = []
    for c in _PRODUCT_COLS:
        if c == "id":
            expr = "coalesce(s.id, n.id)"
        elif c in ("price", "price_usd"):
            expr = f"CASE WHEN s.id IS NULL THEN n.{c} WHEN n.id IS NULL THEN s.{c} ELSE coalesce(n.{c}, s.{c}) END"
        elif c in ("quality_score", "ingested_at"):
            expr = f"CASE WHEN n.id IS NULL THEN s.{c} ELSE n.{c} END"
        else:
            expr = f"CASE WHEN s.id IS NULL THEN n.{c} ELSE s.{c} END"
        cols.append(f"{expr} AS {c}")
    return f"SELECT {', '.join(cols)} FROM product_fact s FULL OUTER JOIN ({new}) n ON s.id = n.id"


UPSERT_PRODUCTS = _upsert_products(BUILD_PRODUCT_FACT)
LOAD_BATCH = UPSERT_PRODUCTS


def _on_products(body):
    return f"WITH products AS ({UPSERT_PRODUCTS})\n{body}"


CATEGORY_SUMMARY = _on_products(f"""
SELECT category_label, count(*) AS total_listings, count(price) AS priced_listings, {_m('price', 2)} AS avg_price_inr,
  {_r('median(price)', 2)} AS median_price_inr, {_r('min(price)', 2)} AS min_price_inr, {_r('max(price)', 2)} AS max_price_inr,
  {_m('quality_score', 1)} AS avg_quality_score FROM products GROUP BY category_label""")

REGION_SUMMARY = _on_products(f"""
SELECT region, count(DISTINCT supplier_id) AS unique_suppliers, count(*) AS total_listings,
  {_m('price', 2)} AS avg_price_inr, {_m('quality_score', 1)} AS avg_quality
FROM products GROUP BY region ORDER BY total_listings DESC, region NULLS LAST""")

CATEGORY_REGION_USD = _on_products(f"""
SELECT category_label, region, count(*) AS listings, {_m('price_usd', 2)} AS avg_usd
FROM products WHERE price IS NOT NULL GROUP BY category_label, region
ORDER BY listings DESC, category_label NULLS LAST, region NULLS LAST""")

TOP_SUPPLIERS = f"""WITH products AS ({UPSERT_PRODUCTS}), suppliers AS ({UPSERT_SUPPLIERS})
SELECT s.name, s.city, s.state, s.rating, s.response_rate_pct, s.years_in_business, count(*) AS listing_count,
  {_m('p.price', 2)} AS avg_price
FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY s.name, s.city, s.state, s.rating, s.response_rate_pct, s.years_in_business
ORDER BY listing_count DESC, s.name, min(s.supplier_id) LIMIT 10"""

SUPPLIER_SUMMARY = f"""WITH products AS ({UPSERT_PRODUCTS}), suppliers AS ({UPSERT_SUPPLIERS})
SELECT s.name, s.city, s.state, s.rating, s.response_rate_pct, s.years_in_business, count(*) AS listing_count,
  {_m('p.price', 2)} AS avg_price
FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY s.name, s.city, s.state, s.rating, s.response_rate_pct, s.years_in_business"""

SUPPLIER_PRICE_SPREAD = _with_clean("""
SELECT supplier, count(DISTINCT category_label) AS categories, count(*) AS listings,
  min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM (SELECT supplier, category_label, price / median(price) OVER (PARTITION BY category_label) AS ratio
  FROM clean WHERE price IS NOT NULL AND category_label IS NOT NULL)
WHERE supplier IS NOT NULL GROUP BY supplier HAVING count(DISTINCT category_label) >= 2""")

CATEGORY_PRICE_INDEX = f"""WITH prices AS (
  SELECT category_label, CAST(date_trunc('month', landed_at) AS DATE) AS month, id, avg(p.price) AS price
  FROM listings_raw r JOIN ({FLAG_PRICE_ANOMALIES}) p ON p.seq = r.seq JOIN ({LABEL_CATEGORIES}) c ON c.seq = r.seq
  WHERE id IS NOT NULL AND p.price IS NOT NULL AND category_label IS NOT NULL GROUP BY ALL),
months AS (SELECT category_label, month, count(*) AS listings,
  lag(month) OVER (PARTITION BY category_label ORDER BY month) AS previous FROM prices GROUP BY category_label, month),
ratios AS (SELECT m.category_label, m.month, any_value(m.listings) AS listings, count(o.id) AS matched,
    exp(avg(ln(n.price / o.price))) AS price_ratio
  FROM months m JOIN prices n ON n.category_label = m.category_label AND n.month = m.month
  LEFT JOIN prices o ON o.category_label = m.category_label AND o.month = m.previous AND o.id = n.id
  GROUP BY m.category_label, m.month)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY category_label ORDER BY month) AS price_index
FROM ratios"""

CONSTRAINT_VIOLATIONS = f"""WITH clean AS ({CLEAN_LISTINGS}), products AS ({UPSERT_PRODUCTS}), suppliers AS ({UPSERT_SUPPLIERS})
SELECT * FROM (
  SELECT 'clean' AS table_name, 'null_id' AS rule, count(*) AS n_rows FROM clean WHERE id IS NULL
  UNION ALL SELECT 'clean', 'null_title', count(*) FROM clean WHERE title IS NULL
  UNION ALL SELECT 'clean', 'null_supplier_name', count(*) FROM clean WHERE supplier IS NULL
  UNION ALL SELECT 'products', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM products GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'suppliers', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM suppliers GROUP BY supplier_id HAVING count(*) > 1)
  UNION ALL SELECT 'products', 'missing_supplier', count(*) FROM products p WHERE NOT EXISTS (
    SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)
) WHERE n_rows > 0"""

INGESTION_AUDIT = """
SELECT batch_id, count(*) AS attempts,
  arg_max(run_id, (started_at, run_id)) AS last_run_id, arg_max(status, (started_at, run_id)) AS last_status,
  arg_max(started_at, (started_at, run_id)) AS last_started_at, arg_max(finished_at, (started_at, run_id)) AS last_finished_at,
  bool_or(status = 'success') AS loaded
FROM load_runs GROUP BY batch_id"""

LATE_LISTING_REPORT = """
SELECT batch_id, min(landed_at) AS landed_at, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(scraped_at) > 24 * 3600e6) AS late_rows,
  max((epoch_us(landed_at) - epoch_us(scraped_at)) / 3600e6) AS max_lag_hours
FROM listings_raw GROUP BY batch_id"""

# Per batch; a NULL id is one id. An id is re-sent when a batch landed earlier (ties: smaller
# batch_id) already carried it.
BATCH_DUPLICATE_RATE = f"""
WITH b AS (SELECT batch_id, min(landed_at) AS t, count(*) AS records FROM listings_raw GROUP BY batch_id),
ids AS (SELECT DISTINCT l.batch_id, b.t, l.id IS NULL AS nul, coalesce(l.id, '') AS k
        FROM listings_raw l JOIN b USING (batch_id)),
flagged AS (
  SELECT i.batch_id, EXISTS (SELECT 1 FROM ids j WHERE j.nul = i.nul AND j.k = i.k
                             AND (j.t < i.t OR (j.t = i.t AND j.batch_id < i.batch_id))) AS resent
  FROM ids i)
SELECT batch_id, b.t AS landed_at, b.records, count(*) AS distinct_ids, b.records - count(*) AS repeated_in_batch,
  count(*) FILTER (WHERE resent) AS resent_ids,
  {_r('100.0 * count(*) FILTER (WHERE resent) / count(*)', 2)} AS resent_pct
FROM flagged JOIN b USING (batch_id) GROUP BY batch_id, b.t, b.records"""

# Each batch cleaned alone; a product's stored price takes each batch's price unless it is NULL.
_HISTORY_ORDER = "PARTITION BY id ORDER BY landed_at, batch_id"
PRODUCT_PRICE_HISTORY = f"""
WITH c AS ({_clean_from(ENRICH_LISTINGS, 'batch_id, id')}),
b AS (SELECT batch_id, min(landed_at) AS t FROM listings_raw GROUP BY batch_id),
touch AS (SELECT c.id, c.batch_id, b.t AS landed_at, c.price FROM c JOIN b USING (batch_id)
          WHERE c.id IS NOT NULL AND c.title IS NOT NULL),
h AS (
  SELECT touch.*, s.price AS stored,
    coalesce(last_value(touch.price IGNORE NULLS) OVER (PARTITION BY touch.id ORDER BY touch.landed_at, touch.batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), s.price) AS price_after
  FROM touch LEFT JOIN product_fact s ON s.id = touch.id),
p AS (SELECT *, coalesce(lag(price_after) OVER ({_HISTORY_ORDER}), stored) AS price_before FROM h)
SELECT id, batch_id, landed_at, price AS offered_price, price_before, price_after,
  {_r('price_after - price_before', 2)} AS price_change
FROM p"""

_BATCHES = f"""c AS ({_clean_from(ENRICH_LISTINGS, 'batch_id, id')}),
b AS (SELECT batch_id, min(landed_at) AS t FROM listings_raw GROUP BY batch_id)"""

# Stored profiles are upserted batch by batch; a version is a run of rows with the same stored profile.
_UNTIL_NOW = "PARTITION BY supplier_id ORDER BY k, t, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
SUPPLIER_HISTORY = f"""
WITH {_BATCHES},
n AS (SELECT {_hash('supplier')} AS supplier_id, supplier AS name, rating, response_rate_pct, 1 AS k, t, batch_id
  FROM (SELECT c.*, b.t, row_number() OVER (PARTITION BY c.batch_id, supplier ORDER BY seq) AS place FROM c JOIN b USING (batch_id)
        WHERE supplier IS NOT NULL) WHERE place = 1),
u AS (SELECT supplier_id, name, rating, response_rate_pct, 0 AS k, NULL::TIMESTAMP AS t, '' AS batch_id FROM supplier_dim
  UNION ALL SELECT * FROM n),
s AS (SELECT supplier_id, k, t, batch_id, first_value(name) OVER ({_UNTIL_NOW}) AS name,
    last_value(rating IGNORE NULLS) OVER ({_UNTIL_NOW}) AS rating,
    last_value(response_rate_pct IGNORE NULLS) OVER ({_UNTIL_NOW}) AS response_rate_pct FROM u),
v AS (SELECT *, row_number() OVER w > 1 AND lag(rating) OVER w IS NOT DISTINCT FROM rating
    AND lag(response_rate_pct) OVER w IS NOT DISTINCT FROM response_rate_pct AS same
  FROM s WINDOW w AS (PARTITION BY supplier_id ORDER BY k, t, batch_id))
SELECT supplier_id, row_number() OVER w AS version, name, rating, response_rate_pct, t AS valid_from, lead(t) OVER w AS valid_to
FROM v WHERE NOT same WINDOW w AS (PARTITION BY supplier_id ORDER BY k, t, batch_id)"""

COMPACT_LISTING_LAKE = f"""
WITH {_BATCHES}
SELECT * EXCLUDE (place) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY b.t DESC, c.batch_id DESC) AS place FROM c JOIN b USING (batch_id))
WHERE place = 1"""

# Pages that share a listing id, directly or through others, are one offer.
MATCH_SPLIT_OFFERS = f"""
WITH RECURSIVE r AS (SELECT url, CASE WHEN id <> '' AND title <> '' AND supplier <> '' THEN id END AS id
  FROM listings_raw WHERE url NOT IN ('', '{D.SITE_BASE}')),
pair AS (SELECT DISTINCT a.url, b.url AS other FROM r a JOIN (SELECT id, min(url) AS url FROM r GROUP BY id) b ON a.id = b.id),
near AS (SELECT url, other FROM pair UNION SELECT other, url FROM pair),
reach AS (SELECT DISTINCT url, url AS other FROM r UNION SELECT reach.url, near.other FROM reach JOIN near ON near.url = reach.other),
offer AS (SELECT url, min(other) AS offer_url FROM reach GROUP BY url)
SELECT url, offer_url, offer_ids, offer_records FROM offer JOIN (
  SELECT offer_url, count(DISTINCT id) AS offer_ids, count(*) AS offer_records FROM r JOIN offer USING (url) GROUP BY offer_url
) USING (offer_url)"""

_PRICE = f"coalesce({_num('price')}, {_parse('price_raw')})"
SUSPECT_PRICES = f"""
WITH p AS (SELECT * REPLACE ({_PRICE} AS price) FROM listings_raw
  WHERE url NOT IN ('', '{D.SITE_BASE}') AND {_PRICE} BETWEEN {D.PRICE_MIN} AND {D.PRICE_MAX}),
u AS (SELECT url, CASE WHEN count(*) >= 3 THEN median(price) END AS usual_price
  FROM (SELECT DISTINCT * EXCLUDE (seq) FROM p) GROUP BY url)
SELECT seq, url, price, usual_price, price >= 10 * usual_price OR price <= usual_price / 10 AS suspect FROM p JOIN u USING (url)"""

def _tidy(x):
    return f"regexp_replace(regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g')"


COMPARE_OFFERS = _with_clean(f"""
SELECT o.seq, o.price, count(DISTINCT r.rival) AS suppliers,
  arg_min(r.seq, (r.price, r.seq)) FILTER (WHERE r.rival <> o.rival) AS rival_seq,
  arg_min(r.supplier, (r.price, r.seq)) FILTER (WHERE r.rival <> o.rival) AS rival_supplier,
  min(r.price) FILTER (WHERE r.rival <> o.rival) AS rival_price
FROM offer o JOIN offer r ON o.words = r.words AND o.unit = r.unit GROUP BY o.seq, o.price""").replace(
    "SELECT o.seq, o.price", f""", offer AS (SELECT seq, price, supplier, unit, lower({_tidy('supplier')}) AS rival,
  list_sort(list_distinct(string_split(lower({_tidy('title')}), ' '))) AS words FROM clean
  WHERE price IS NOT NULL AND {_tidy('title')} <> '' AND {_tidy('supplier')} <> '' AND {_tidy('unit')} <> '')
SELECT o.seq, o.price""", 1)

# Per batch; batches are ordered by landing time, then batch_id.
SUPPLIER_CHURN = """
WITH b AS (SELECT batch_id, min(landed_at) AS t FROM listings_raw GROUP BY batch_id),
s AS (SELECT DISTINCT r.batch_id, b.t, r.supplier FROM listings_raw r JOIN b USING (batch_id) WHERE r.supplier IS NOT NULL),
f AS (
  SELECT s.batch_id, s.supplier,
    EXISTS (SELECT 1 FROM s e WHERE e.supplier = s.supplier
            AND (e.t < s.t OR (e.t = s.t AND e.batch_id < s.batch_id))) AS earlier,
    EXISTS (SELECT 1 FROM s e WHERE e.supplier = s.supplier
            AND (e.t > s.t OR (e.t = s.t AND e.batch_id > s.batch_id))) AS later,
    s.supplier IN (SELECT name FROM supplier_dim WHERE name IS NOT NULL) AS known
  FROM s)
SELECT b.batch_id, b.t AS landed_at, count(f.supplier) AS suppliers,
  count(f.supplier) FILTER (WHERE NOT earlier AND NOT known) AS new_suppliers,
  count(f.supplier) FILTER (WHERE earlier OR known) AS returning_suppliers,
  count(f.supplier) FILTER (WHERE NOT later) AS not_seen_again
FROM b LEFT JOIN f USING (batch_id) GROUP BY b.batch_id, b.t"""

APPROX_DISTINCT_SUPPLIERS = _with_clean(
    "SELECT region, count(*) AS listings, count(DISTINCT supplier) AS suppliers_est FROM clean GROUP BY region")

LAND_LISTING_BATCHES = "SELECT * FROM listings_raw"

SCAN_PARTITION_PRUNED = _with_clean("""
SELECT seq, id, category, category_label, price, quality_score, 'r-test-0001' AS run_id
FROM clean WHERE category = 'textile-fabric'""")

STREAM_CATEGORY_COUNTS = f"""
SELECT coalesce({_case_map('category', _LABEL, 'NULL')}, category) AS category_label,
  date_trunc('hour', scraped_at) AS window_start, count(*) AS n,
  count(*) FILTER (WHERE {_num('price')} IS NOT NULL) AS priced
FROM listings_raw GROUP BY 1, 2"""

_UID = "substr(md5(url), 1, 14)"

CRAWL_FRONTIER = f"""
SELECT category, CAST(p AS INTEGER) AS page, url, substr(md5(url), 1, 14) AS uid FROM (
  SELECT category, p, '{D.SEARCH_BASE}?ss=' || category || '&page=' || CAST(p AS VARCHAR) AS url
  FROM (SELECT DISTINCT category FROM search_pages WHERE category IS NOT NULL), range(1, {D.FRONTIER_PAGES + 1}) t(p))"""

_PAGE_OUTCOMES = f"""
SELECT url, {_UID} AS uid, any_value(category) AS category, count(DISTINCT (fetched_at, html)) AS fetches,
  bool_or(html IS NOT NULL) AS fetched_ok, {_UID} IN (SELECT uid FROM seen_urls) AS seen
FROM search_pages GROUP BY url"""

UNSEEN_PAGES = f"SELECT url, uid, category, fetches, fetched_ok FROM ({_PAGE_OUTCOMES}) WHERE NOT seen"

ADVANCE_CHECKPOINT = f"""
SELECT uid FROM seen_urls UNION SELECT {_UID} FROM search_pages WHERE html IS NOT NULL"""

CRAWL_STATS = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE NOT seen) AS attempted,
  count(*) FILTER (WHERE NOT seen AND fetched_ok) AS success, count(*) FILTER (WHERE seen) AS skipped,
  count(*) FILTER (WHERE NOT seen AND NOT fetched_ok) AS failed FROM ({_PAGE_OUTCOMES})"""
