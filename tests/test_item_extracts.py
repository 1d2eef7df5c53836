"""CSV extracts of item lines against a plain reading of the same texts with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

import pytest

from shopsight.operators import extracts
from shopsight.plans import jobs
from shopsight.plans.inputs import Commerce
from shopsight.sources.publish import open_table
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import ORDER_ITEMS

COLUMNS = ORDER_ITEMS.fieldNames()
HEADER = ",".join(COLUMNS)
GOOD = "a,1,p,s,2023-02-28 10:00:00,9.5,-3"


def parsed(name, text):
    """(is well written, value) of one field's text."""
    if text == "":
        return True, None
    if name.endswith("_id") and name != "order_item_id":
        return True, text
    try:
        if name == "order_item_id":
            value = int(text)
            return re.fullmatch("-?[0-9]+", text) is not None and -(2**31) <= value < 2**31, value
        if name == "shipping_limit_date":
            good = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text)
            return good is not None, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) is not None and abs(Decimal(text)) < 10**10, Decimal(text).quantize(Decimal("0.01"))
    except (ValueError, ArithmeticError):
        return False, None


def expected(extract_id, content):
    """Loaded rows and the numbers of rejected lines; None where the header is wrong."""
    *lines, rest = content.split("\n")
    lines = [line.removesuffix("\r") for line in lines]
    header = next(csv.reader(lines[:1]), [])
    if sorted(header) != sorted(COLUMNS):
        return None
    loaded, rejected = [], [len(lines) + 1] if rest else []
    for number, line in enumerate(lines[1:], 2):
        if not line:
            continue
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            fields = []
        values = {name: parsed(name, text) for name, text in zip(header, fields)}
        if len(fields) == len(COLUMNS) and all(good for good, _ in values.values()):
            loaded.append((extract_id, number, *(values[name][1] for name in COLUMNS)))
        else:
            rejected.append(number)
    return loaded, sorted(rejected)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_every_line_is_loaded_or_set_aside(spark, data_root, scratch, folder):
    found = jobs.item_extract_ingest(spark, f"{data_root}/{folder}", scratch)
    assert found.columns == ["extract_id", "line_number", *COLUMNS]
    delivered = {r.extract_id: r.content for r in load_source(spark, f"{data_root}/{folder}", "item_extracts").collect()}
    results = {i: expected(i, content) for i, content in delivered.items()}
    good = {i: r for i, r in results.items() if r is not None}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(row) for rows, _ in good.values() for row in rows)
    rejected = open_table(spark, f"{scratch}/rejected_lines").collect()
    assert sorted((r.extract_id, r.line_number) for r in rejected) == sorted((i, n) for i, (_, ns) in good.items() for n in ns)
    for r in rejected:
        assert r.line == delivered[r.extract_id].split("\n")[r.line_number - 1].removesuffix("\r")
    files = open_table(spark, f"{scratch}/rejected_extracts").collect()
    assert {r.extract_id: r.content for r in files} == {i: delivered[i] for i in set(results) - set(good)}


def test_problems_are_named(spark):
    lines = {  # made-up lines, each with the problem it should have
        GOOD: None,
        ",,,,,,": None,
        '"a ""b"", c",1,p,s,,"1",': None,
        "a,1,p,s,2023-02-29 10:00:00,9.5,3": "malformed values",
        "a, 1,p,s,,9.5,3": "malformed values",
        "a,+1,p,s,,9.5,3": "malformed values",
        "a,2147483648,p,s,,9.5,3": "malformed values",
        "a,1,p,s,,1.234,3": "malformed values",
        "a,1,p,s,,12345678901,3": "malformed values",
        "a,1,p,s,,٣,3": "malformed values",
        "a,1,p,s,,3": "wrong number of fields",
        "a,1,p,s,,3,3,": "wrong number of fields",
        " ": "wrong number of fields",
        '"a,1,p,s,,3,3': "misplaced quotes",
        'a"b,1,p,s,,3,3': "misplaced quotes",
        '"a"b,1,p,s,,3,3': "misplaced quotes",
        f"{'x' * 100_000},1,p,s,,3,3": None,
        f'"{chr(34) * 20_000}",1,p,s,,3,3': None,
    }
    content = "\r\n".join([HEADER, *lines, "", GOOD])
    given = spark.createDataFrame([(1, None, content)], "extract_id long, received_at timestamp_ntz, content string")
    found = extracts.parse_item_extracts(given).orderBy("line_number").collect()
    assert [(r.line, r.problem) for r in found] == [*lines.items(), (GOOD, "cut off")]
    assert found[-1].line_number == len(lines) + 3
    assert found[2].order_id == 'a "b", c'
    assert found[3].malformed == ["shipping_limit_date"]


def test_extracts_without_the_right_header_are_set_aside_whole(spark):
    contents = [None, "", HEADER, "\n" + HEADER + "\n", HEADER.upper() + "\n", HEADER + ",price\n" + GOOD + ",1\n", HEADER + "\n"]
    rows = [(i, None, content) for i, content in enumerate(contents)]
    given = spark.createDataFrame(rows, "extract_id long, received_at timestamp_ntz, content string")
    assert extracts.parse_item_extracts(given).collect() == []
    assert sorted(r.extract_id for r in extracts.rejected_extracts(given).collect()) == [0, 1, 2, 3, 4, 5]


def test_the_sales_job_reads_the_loaded_lines(spark, odd, scratch):
    loaded = jobs.item_extract_ingest(spark, odd, f"{scratch}/lines").select(*COLUMNS)
    assert loaded.schema == ORDER_ITEMS
    tables = {name: load_source(spark, odd, name) for name in ("shop_orders", "products", "category_translation")}
    paths = jobs.run_category_sales(Commerce(lambda name: tables.get(name, loaded)), f"{scratch}/reports")
    assert spark.read.parquet(paths["category_overall_performance"]).columns[0] == "category_final"
