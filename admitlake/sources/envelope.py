"""Uploaded JSON documents: a list of rows, or an object with a ``rows`` list.

Each body is parsed once, by Python's JSON parser in Arrow batches, and every
object of its list becomes a row with its own fields and text. Spark's JSON
functions cannot do this: they read a text element that holds an object's JSON
like the object itself. Anything else (other shapes, invalid or cut-off JSON,
elements that are not objects) yields no rows. Uploads spread over tasks like
any table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.shipping import ship_by_value
from admitlake.schemas import UPLOAD_ROW_FIELDS
from admitlake.session import spread_for_python

ship_by_value(__name__)

# JSON keys (case-sensitive) of the fields that are not spelt like them; the first with a value counts.
_KEYS = {"us_international": ("US/International",), "gpa": ("gpa", "GPA"), "degree": ("degree", "Degree")}

# Upload rows that are sent to Spark at a time.
_BATCH_ROWS = 5_000


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def listed_rows(body: str | None) -> list[tuple[int, dict]]:
    """The objects of an upload's list with their index in it."""
    try:
        document = json.loads(body or "", parse_constant=_reject)
    except (ValueError, RecursionError):
        return []
    elements = document.get("rows") if isinstance(document, dict) else document
    return [(i, e) for i, e in enumerate(elements) if isinstance(e, dict)] if isinstance(elements, list) else []


def _text(value: object) -> str | None:
    """A field as text: strings as they are, other values as JSON; halves of surrogate pairs become question marks."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _fields(row: dict) -> list[str | None]:
    """The upload fields of a row and its own JSON text."""
    keys = [_KEYS.get(field, (field,)) for field in UPLOAD_ROW_FIELDS]
    return [*(_text(next((row[k] for k in options if row.get(k) is not None), None)) for options in keys), _text(row)]


def upload_rows_and_elements(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Upload rows (payload_id, pos, row fields) plus each row's own JSON text ``element``.

    ``pos`` is the zero-based index of the record in its body's row list.
    """
    names = ["payload_id", "pos", *UPLOAD_ROW_FIELDS, "element"]

    def as_batch(rows: list[list]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), *[pa.string()] * (len(names) - 2)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = []
        for batch in batches:
            for payload, text in zip(batch["payload_id"].to_pylist(), batch["body"]):
                for pos, row in listed_rows(text.as_py()):
                    found.append([payload, pos, *_fields(row)])
                    if len(found) == _BATCH_ROWS:
                        yield as_batch(found)
                        found = []
        yield as_batch(found)

    schema = "payload_id long, pos int, " + ", ".join(f"{name} string" for name in names[2:])
    bodies = payloads.select(F.col("payload_id").cast("long"), F.col(body).alias("body"))
    return spread_for_python(bodies).mapInArrow(unpack, schema)


def upload_rows(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One row per uploaded record: payload_id, pos and the upload row fields."""
    return upload_rows_and_elements(payloads, body).drop("element")
