"""Newline-delimited JSON deliveries parsed with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS

_FIELD_TYPES = {f.name: f.dataType.simpleString() for f in RAW_REVIEW_SCHEMA.fields}
_OBJECT = "struct<" + ", ".join(f"{name}: variant" for name in _FIELD_TYPES) + ">"
# Strict JSON: no single quotes, bare names or NaN.
_STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false"}


def _typed_field(value: F.Column, name: str) -> F.Column:
    """One field of a parsed object; a wrong JSON type gives null."""
    kind = F.schema_of_variant(value)
    wanted = _FIELD_TYPES[name]
    if wanted == "string":
        ok = kind == F.lit("STRING")
    elif wanted == "double":
        ok = kind.isin("BIGINT", "DOUBLE", "DECIMAL", "FLOAT") | kind.startswith("DECIMAL")
    else:
        ok = kind == F.lit("BIGINT")
    return F.when(ok, F.try_variant_get(value, "$", wanted))


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw JSON lines into typed review records and rejected lines.

    Records carry every input column except the raw line, plus the nine review
    fields typed by ``RAW_REVIEW_SCHEMA``: strings for ids, text and date, a
    double for stars and bigints for votes. A missing field, a JSON null or a
    value of another JSON type (a string for a number, a fraction for an
    integer, an object for a string) gives null for that field only. Extra
    fields are ignored. Of a key that an object repeats, the last value holds. Lines that are not
    exactly one JSON object (empty, truncated, ``null``, an array, trailing characters) are
    returned as rejects with their other columns and the raw line.
    """
    # The parser stops after the first value. Closed by either kind of bracket,
    # a line parses to one object only if nothing follows it.
    line = F.col(line_col)
    inside = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), f"struct<v: {_OBJECT}>", _STRICT)["v"]
    alone = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{_OBJECT}>", _STRICT)) == 1
    parsed = lines.withColumn("__doc", F.when(alone, inside))
    keep = [c for c in lines.columns if c != line_col]
    records = parsed.where(F.col("__doc").isNotNull()).select(
        *keep, *[_typed_field(F.col("__doc")[name], name).alias(name) for name in REVIEW_COLUMNS]
    )
    rejects = parsed.where(F.col("__doc").isNull()).select(*keep, F.col(line_col))
    return records, rejects


def read_json_reviews(spark: SparkSession, path: str, schema=RAW_REVIEW_SCHEMA) -> DataFrame:
    """Scan newline-delimited JSON review files with an explicit schema.

    Malformed lines become all-null rows (permissive mode); cleaning drops them
    because stars and text are null. Pass ``schema=None`` to infer the schema.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
