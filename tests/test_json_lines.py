"""Delivered lines, made up for the tests: which are records, and what their fields hold."""

from __future__ import annotations

import pytest

from revlens.sources.json_lines import parse_review_lines

RECORDS = {
    '{"review_id":"a","stars":4,"extra":1,"extra":2}': ("a", 4.0, None),
    '{"review_id":"a","review_id":"b","useful":1,"useful":2}': ("b", None, 2),
    '{"review_id":"a","extra":{"x":1,"x":2}}': ("a", None, None),
    '{"review_id":1,"stars":"4","useful":1.5}': (None, None, None),
    " {} ": (None, None, None),
}
REJECTS = ["", "null", "5", "[1]", '[{"review_id":"a"}]', "{broken", '{"review_id":"tr', '{"review_id":"a"}}', '{"review_id":"a"}]',
           '{"review_id":"a"} x', '{"stars":1},{"stars":2}', '{"stars":1}, "w":{"stars":2}', "{'stars':1}", '{"stars":NaN}', None]


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_records_and_rejects(spark, allowed):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    try:
        lines = spark.createDataFrame([(i, x) for i, x in enumerate([*RECORDS, *REJECTS])], "line_no int, line string")
        records, rejects = parse_review_lines(lines)
        found = [(r.review_id, r.stars, r.useful) for r in records.orderBy("line_no").collect()]
        assert found == list(RECORDS.values())
        assert [r.line for r in rejects.orderBy("line_no").collect()] == REJECTS
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
