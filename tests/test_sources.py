"""Sources and sinks round-trip through a fresh folder: headered CSV with a
declared schema and files of JSON record arrays; broken files fail."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shopsight.sources import readers, schemas
from tests.conftest import rows_of


def test_csv_round_trip_with_declared_schema(spark, odd, scratch):
    products = readers.load_source(spark, odd, "products")
    untrimmed = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    products.write.options(**untrimmed).csv(f"{scratch}/products")
    back = readers.read_csv(spark, f"{scratch}/products", schemas.PRODUCTS)
    assert back.schema == schemas.PRODUCTS
    assert rows_of(back.collect()) == rows_of(products.collect())


def test_csv_with_other_header_fails(spark, odd, scratch):
    products = readers.load_source(spark, odd, "products").withColumnRenamed("product_weight_g", "weight")
    products.write.option("header", "true").csv(f"{scratch}/products")
    with pytest.raises(Exception, match="(?i)header|schema"):
        readers.read_csv(spark, f"{scratch}/products", schemas.PRODUCTS).collect()


def test_csv_without_schema_infers_types(spark, scratch):
    os.makedirs(f"{scratch}/plain")
    with open(f"{scratch}/plain/part.csv", "w") as out:
        out.write("id,score,name\n1,2.5,a\n2,,b\n")
    df = readers.read_csv(spark, f"{scratch}/plain")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert df.count() == 2


def test_json_record_arrays_bind_by_name(spark, scratch):
    os.makedirs(f"{scratch}/records")
    # Made-up screening values for the test.
    first = [{"age": 63, "oldpeak": 2.3}, {"oldpeak": 1.0, "age": 41, "note": "extra key"}]
    second = [{"age": 58}]
    for i, batch in enumerate((first, second)):
        with open(f"{scratch}/records/batch-{i}.json", "w") as out:
            json.dump(batch, out)
    schema = StructType([StructField("age", IntegerType()), StructField("oldpeak", DoubleType())])
    df = readers.read_json_records(spark, f"{scratch}/records", schema)
    assert df.columns == ["age", "oldpeak"]
    assert sorted(df.collect(), key=lambda r: r.age) == [(41, 1.0), (58, None), (63, 2.3)]


@pytest.mark.parametrize("text", [
    '[{"age": 63}, {"age": 4',  # cut off
    '[{"age": 63}] [{"age": 41}]',
    '[{"age": "old"}]',
])
def test_broken_json_files_fail(spark, scratch, text):
    os.makedirs(f"{scratch}/records")
    with open(f"{scratch}/records/batch.json", "w") as out:
        out.write(text)
    with pytest.raises(Exception, match="(?i)malformed|one JSON array"):
        readers.read_json_records(spark, f"{scratch}/records", StructType([StructField("age", IntegerType())])).collect()


def test_csv_value_of_another_type_fails(spark, scratch):
    os.makedirs(f"{scratch}/plain")
    with open(f"{scratch}/plain/part.csv", "w") as out:
        out.write("id,amount\n1,12.50\n2,12;50\n")
    schema = StructType([StructField("id", IntegerType()), StructField("amount", DoubleType())])
    with pytest.raises(Exception, match="(?i)malformed"):
        readers.read_csv(spark, f"{scratch}/plain", schema).collect()
