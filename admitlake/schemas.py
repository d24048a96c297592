"""Explicit schemas of every table the library reads or writes.

Reading with a fixed schema keeps scans free of inference passes and makes
the column types independent of what a particular file happens to hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Listing pages as fetched: one row per fetch of one numbered page of a crawl.
LISTING_PAGES = _struct(
    ("page_key", LongType()),
    ("crawl_id", LongType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

# Names of the 19 raw record fields, in export order. The export spells three
# of them differently (see EXPORT_KEYS).
RAW_FIELDS = [
    "id",
    "program",
    "university",
    "comments",
    "date_added",
    "url",
    "status",
    "status_date",
    "accepted",
    "rejected",
    "term",
    "us_international",
    "degree",
    "gpa",
    "gre",
    "grev",
    "greaw",
    "llm_generated_program",
    "llm_generated_university",
]

RAW_RECORD = _struct(*[(f, LongType() if f == "id" else StringType()) for f in RAW_FIELDS])

# JSON key spelling of the raw fields in exported files and uploads.
EXPORT_KEYS = {
    "us_international": "US/International",
    "llm_generated_program": "llm-generated-program",
    "llm_generated_university": "llm-generated-university",
}

SCORE_COLUMNS = ["gpa", "gre", "gre_v", "gre_aw"]

# The typed store, key p_id.
APPLICANTS = _struct(
    ("p_id", LongType()),
    ("program", StringType()),
    ("university", StringType()),
    ("comments", StringType()),
    ("date_added", DateType()),
    ("url", StringType()),
    ("status", StringType()),
    ("term", StringType()),
    ("us_or_international", StringType()),
    ("gpa", DoubleType()),
    ("gre", DoubleType()),
    ("gre_v", DoubleType()),
    ("gre_aw", DoubleType()),
    ("degree", StringType()),
    ("llm_generated_program", StringType()),
    ("llm_generated_university", StringType()),
)
APPLICANT_COLUMNS = [f.name for f in APPLICANTS.fields]

# Text columns of the store whose missing value may be the text None.
# us_or_international is deliberately absent: the literal None is a stated origin.
SENTINEL_TEXT_COLUMNS = [
    "program",
    "university",
    "comments",
    "url",
    "status",
    "term",
    "degree",
    "llm_generated_program",
    "llm_generated_university",
]

STD_PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("received_at", TimestampType()),
    ("file_name", StringType()),
    ("body", StringType()),
)

MODEL_REPLIES = _struct(
    ("reply_id", LongType()),
    ("program_text", StringType()),
    ("model", StringType()),
    ("replied_at", TimestampType()),
    ("reply", StringType()),
)

VOCABULARY_LINES = _struct(("line_no", IntegerType()), ("name", StringType()))

# One parsed <tr> of a listing page. cell_hrefs holds the first link of each
# cell so that the link of a particular cell can be read without re-parsing.
TABLE_ROW = StructType(
    [
        StructField("cells", ArrayType(StringType()), True),
        StructField("spans", ArrayType(StringType()), True),
        StructField("divs", ArrayType(StringType()), True),
        StructField("href", StringType(), True),
        StructField("paragraph", StringType(), True),
        StructField("cell_hrefs", ArrayType(StringType()), True),
    ]
)
# Result of parsing one page: has_tbody tells a page without a table body
# apart from one with an empty body.
PARSED_PAGE = StructType(
    [
        StructField("has_tbody", BooleanType(), True),
        StructField("rows", ArrayType(TABLE_ROW), True),
    ]
)

# Upload rows after unpacking the JSON envelope.
UPLOAD_ROW_FIELDS = [
    "program",
    "comments",
    "date_added",
    "url",
    "status",
    "term",
    "us_international",
    "gpa",
    "degree",
    "university",
]

STORE_TABLES = {
    "listing_pages": LISTING_PAGES,
    "result_records": RAW_RECORD,
    "applicants": APPLICANTS,
    "std_payloads": STD_PAYLOADS,
    "model_replies": MODEL_REPLIES,
    "canon_programs": VOCABULARY_LINES,
    "canon_universities": VOCABULARY_LINES,
}
