"""Default parameters of the listing jobs.

Each value here is a domain constant that decides results (labels, regions, bounds,
fallback rates, stop words, selectors). Jobs take them as keyword arguments so callers
can override any of them.
"""

# Display label of each known category slug.
CATEGORY_LABELS = {
    "industrial-machinery": "Industrial Machinery",
    "electronics-components": "Electronics Components",
    "textile-fabric": "Textile & Fabric",
    "agriculture-equipment": "Agriculture Equipment",
    "construction-materials": "Construction Materials",
}

# Sales region of each Indian state name; any other state maps to OTHER_REGION.
REGION_STATES = {
    "West": ["Maharashtra", "Gujarat", "Rajasthan", "Goa"],
    "North": ["Delhi", "Haryana", "Punjab", "Uttar Pradesh", "Uttarakhand"],
    "South": ["Tamil Nadu", "Telangana", "Andhra Pradesh", "Kerala", "Karnataka"],
    "East": ["West Bengal", "Odisha", "Bihar", "Jharkhand", "Assam"],
    "Central": ["Madhya Pradesh", "Chhattisgarh"],
}
OTHER_REGION = "Other"

# Plausible INR price range; both bounds are valid prices.
PRICE_MIN = 1.0
PRICE_MAX = 50_000_000.0

SCHEMA_VERSION = "v2"
DEFAULT_CURRENCY = "INR"

# INR exchange rates used when the stored rate response is unusable.
FALLBACK_USD_RATE = 0.012
FALLBACK_EUR_RATE = 0.011

# Country context used when the stored country response is unusable.
FALLBACK_COUNTRY_REGION = "Asia"
FALLBACK_COUNTRY_SUBREGION = "Southern Asia"

# Price bands in INR: (label, lower bound inclusive, upper bound exclusive). The dash is U+2013.
PRICE_BANDS = [
    ("<1K", 0.0, 1_000.0),
    ("1K–10K", 1_000.0, 10_000.0),
    ("10K–1L", 10_000.0, 100_000.0),
    ("1L–10L", 100_000.0, 1_000_000.0),
    (">10L", 1_000_000.0, None),
]

# Response-rate tiers: (label, lower bound inclusive, upper bound exclusive).
RESPONSE_TIERS = [
    ("Low", 0.0, 60.0),
    ("Medium", 60.0, 80.0),
    ("High", 80.0, 95.0),
    ("Excellent", 95.0, 101.0),
]

# Supplier maturity by years in business: (label, lower bound exclusive, upper bound inclusive).
MATURITY_BANDS = [
    ("Startup", 0.0, 3.0),
    ("Growing", 3.0, 7.0),
    ("Established", 7.0, 15.0),
    ("Veteran", 15.0, None),
]

RATING_MIN = 1.0
RATING_MAX = 5.0

# Words left out of title keyword counts.
STOP_WORDS = [
    "the", "and", "for", "with", "of", "in", "a", "an", "to", "by",
    "from", "or", "is", "at", "on", "be", "as",
]
MIN_KEYWORD_LENGTH = 3

# Site and search addresses of the marketplace.
SITE_BASE = "https://www.tradeboard.example"
SEARCH_BASE = "https://search.tradeboard.example/search.mp"
FRONTIER_PAGES = 3

# Card selectors, in priority order: the first that matches anything on a page supplies its cards.
CARD_SELECTORS = [
    "div.prd-card",
    "li.listing",
    "div.product-item",
    "div[class*='prod']",
    "div[class*='listing']",
]
# Field selectors: the first descendant of a card, in document order, matching any alternative.
FIELD_SELECTORS = {
    "title": "a.prd-name, h2, h3, .product-title, a[title]",
    "price": ".price, .prd-price, span[class*='price']",
    "supplier": ".comp-name, .supplier, .company-name",
    "location": ".location, .loc, span[class*='loc']",
}

# Length of the hex id prefixes.
LISTING_ID_HEX = 14
AUDIT_ID_HEX = 10

# Late records: scraped more than this many hours before their batch landed.
LATE_AFTER_HOURS = 24

# Landed batches that share one new version of the warehouse tables, and are done again after a stop.
BATCHES_PER_LOAD = 50

# A run of many batches shares out its batches over this many loads at most, and a stream its backlog over this many
# steps. Each writes the warehouse tables anew, so what is written stays in proportion to the tables.
LOADS_PER_RUN = 2

# Daily crawl passes that are written together, and are done again after a stop.
PASSES_PER_WRITE = 100
