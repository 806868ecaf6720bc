"""Candidate rows through records without column names, and records that don't fit."""

import gzip
import json
from pathlib import Path

from riskscope.plans.profiles import candidates
from riskscope.sources import extract
from tests.helpers import rows_of_spark


def test_records_return_the_candidates(spark, tiny_dir, odd_dir, scratch_dir):
    for k, folder in enumerate((tiny_dir, odd_dir)):
        rows = candidates(spark, folder)
        extract.write_extract(rows, f"{scratch_dir}/{k}")
        extract.load_extract(spark, f"{scratch_dir}/{k}", f"{scratch_dir}/rows{k}", f"{scratch_dir}/aside{k}")
        loaded = spark.read.parquet(f"{scratch_dir}/rows{k}")
        assert rows_of_spark(loaded) == rows_of_spark(rows)
        assert dict(loaded.dtypes) == dict(rows.dtypes)
        assert spark.read.parquet(f"{scratch_dir}/aside{k}").count() == 0


def test_every_record_is_loaded_or_set_aside(spark):
    """The records are made up."""
    good = ["1", "6", " M ", "1990-02-28", "3", None, "9", 'a "b", c\r\nd é\U0001f389\\', "1", "9", "5"]

    def changed(place, value):
        return [*good[:place], value, *good[place + 1:]]
    fits = [good, good, changed(2, ""), changed(2, None), changed(0, "-0012")]
    records = {json.dumps(changed(0, "2147483648")): "not_int:option_id", json.dumps(changed(1, "1.0")): "not_bigint:subject_id",
               json.dumps(changed(3, "2023-02-30")): "not_date:birth_date", json.dumps(changed(3, "1990-2-28")): "not_date:birth_date",
               json.dumps(changed(10, "")): "not_int:score", json.dumps(changed(10, " 5")): "not_int:score",
               json.dumps(good[:-1]): "wrong_number_of_fields", json.dumps([*good, None]): "wrong_number_of_fields",
               "[]": "wrong_number_of_fields", "": "not_a_record", '{"a": 1}': "not_a_record", '["1", "2': "not_a_record",
               "null": "not_a_record"}
    lines = [json.dumps(r, ensure_ascii=False).replace(" ", "\\u2028") for r in fits] + list(records)
    found = extract.read_extract(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {r.record: r.reason for r in found.set_aside.collect()} == records
    rows = found.rows.collect()
    assert len(rows) == len(fits)
    assert {r.classification for r in rows} == {good[7]}
    assert sorted((r.gender is None, r.gender or "", r.option_id) for r in rows) == [
        (False, "", 1), (False, " M ", -12), (False, " M ", 1), (False, " M ", 1), (True, "", 1)]


def test_an_empty_delivery_gives_an_empty_table(spark):
    found = extract.read_extract(spark.createDataFrame([], "value string"))
    assert found.rows.count() == 0 and found.rows.columns == list(extract.CANDIDATE_COLUMNS)


def test_records_are_written_to_compressed_files_of_bounded_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(extract, "_FILE_ROWS", 10)
    extract.write_extract(spark.range(0, 45, 1, 1), f"{scratch_dir}/records")
    files = list(Path(f"{scratch_dir}/records").glob("part-*"))
    assert sorted(len(gzip.open(f).readlines()) for f in files) == [5, 10, 10, 10, 10]
