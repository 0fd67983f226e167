"""Curating, compacting and erasing stored tables, on small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.payload import field_types
from jobflow.operators.curation import posting_date, restore_countries
from jobflow.operators.pages import page_versions
from jobflow.operators.relevance import rank_postings, related_words
from jobflow.plans.erasure import erase_user_data
from jobflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA


def test_posting_dates(spark):
    seen = dt.date(2026, 3, 2)
    expected = {
        "2026-02-28": dt.date(2026, 2, 28),
        "\n 01/12/2025\t": dt.date(2025, 12, 1),
        "2 DAYS ago": dt.date(2026, 2, 28),
        "1 day ago": dt.date(2026, 3, 1),
        "0 days ago": seen,
        "2026-02-30": None,
        "31/02/2026": None,
        "0000-01-01": None,
        "2026-02-28\nx": None,
        "2026-2-8": None,
        "800000 days ago": None,
        "99999999999 days ago": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    found = texts.select("text", posting_date(F.col("text"), F.lit(seen)).alias("day")).collect()
    assert {r.text: r.day for r in found} == expected


def test_countries_restored_from_places(spark):
    rows = [
        ("a", "Port ", "S", "Bland", "BB"),
        ("b", "port", "S", None, "AA"),
        ("c", "port", "S", "Aland", "AA"),
        ("d", "PORT", "S", "Kept?", None),  # a tie of three: smallest code, missing name first
        ("e", "port", "s", "Kept", None),
        ("f", None, "S", "Kept", None),
    ]
    postings = spark.createDataFrame(rows, "title string, city string, state string, country_name string, country_code string")
    found = {r.title: (r.country_name, r.country_code, r.country_source) for r in restore_countries(postings).collect()}
    assert found["d"] == (None, "AA", "inferred")
    assert found["e"] == found["f"] == ("Kept", None, "unknown")
    assert found["a"] == ("Bland", "BB", "given") and len(found) == 6


def test_erasing_twice_erases_nothing_more(spark, sf01):
    out = run_dir(spark, "test-erasure")
    first = {r.table_name: r for r in erase_user_data(spark, sf01, out=out).collect()}
    assert first["chat_events"].rows_erased > 0
    for r in erase_user_data(spark, out).collect():
        assert r.rows_erased == 0 and r.rows_before == first[r.table_name].rows_kept


def test_page_versions(spark):
    def page(kind, extra=""):
        return f'<ul><li class="description__job-criteria-item"><h3>Employment type</h3><span>{kind}</span></li></ul>{extra}'

    at = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    rows = [
        ("u", at[0], 200, page("Full-time")),
        ("u", at[0], 200, page("Full-time")),
        ("u", at[1], 200, page("Full-time", "<p>edited</p>")),
        ("u", at[2], 500, "busy"),
        ("u", at[3], 404, page("Contract")),
        ("u", at[4], 410, "gone"),
        ("u", at[5], 200, page("Full-time")),
        ("u", at[6], 200, page("Contract")),
        ("u?x", at[7], 200, None),
        ("failed", at[0], 503, ""),
    ]
    pages = spark.createDataFrame(rows, "url string, fetched_at timestamp, http_status int, html string")
    found = page_versions(pages).orderBy("url", "version").collect()
    assert [(r.url, r.version, r.status, r.employment_type, len(r.criteria), r.valid_from, r.valid_to, r.fetches) for r in found] == [
        ("u", 1, "live", "Full-time", 1, at[0], at[3], 2),
        ("u", 2, "gone", None, 0, at[3], at[5], 2),
        ("u", 3, "live", "Full-time", 1, at[5], at[6], 1),
        ("u", 4, "live", "Contract", 1, at[6], None, 1),
        ("u?x", 1, "live", None, 0, at[7], None, 1),
    ]


def test_field_types_of_repeated_and_nested_keys(spark):
    text = '{"a":1,"a":"x","a":2.5,"b":{"a":null,"c":[{}]},"\\u0074":true,"d":[],"e":null,"f":' + "9" * 5000 + "}"
    data = spark.createDataFrame([(text.encode(),), (b"{}",), (None,)], "data binary")
    found = [r[0] for r in data.select(field_types(F.col("data"))).collect()]
    assert [tuple(f) for f in found[0]] == [
        ("a", "number"), ("a", "string"), ("b", "object"), ("d", "array"), ("e", "null"), ("f", "number"), ("t", "boolean")
    ]
    assert found[1] == [] and found[2] is None
    assert json.loads(text.replace("9" * 5000, "9"))["t"] is True


def test_relevance_without_any_match(spark):
    lake = spark.createDataFrame([("t",) * len(LAKE_COLUMNS) + (dt.date(2026, 1, 1),)], LAKE_SCHEMA)
    searches = spark.createDataFrame([("t", "--"), ("t", "absent"), ("", "T t")], "location string, description string")
    assert [(r.location, r.description, r.rank) for r in rank_postings(searches, lake).collect()] == [("", "T t", 1)]
    assert rank_postings(searches, lake.limit(0)).count() == 0
    assert related_words(spark.createDataFrame([("t",)], "word string"), lake).count() == 0
