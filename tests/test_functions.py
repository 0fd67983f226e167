"""Column functions on hand-written rows, odd ones included."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F
from pyspark.sql import types as T
from jobflow.functions.dates import utc_day
from jobflow.functions.html import criteria_pairs
from jobflow.functions.patterns import term_matches
from jobflow.functions.payload import decode_object, payload_reason
from jobflow.operators.pages import explode_postings


def test_payload_reasons(spark):
    rows = [
        (b"",),
        (b' {"a": 1} ',),
        (b'"just a string"',),
        (b"5",),
        (b"null",),
        (b"[1, 2]",),
        (b'{"a": 1',),
        (b"\xff\xfe{}",),
        (b'{"a": 1, "a": 2}',),
        (b"{'a': 'x'}",),
        (b'{"a": "x"} trailing',),
        (b'{"a": 1} {"b": 2}',),
        (b'{"a": 1}, {"b": 2}',),
        (b'{"a": 1}, "b": {"c": 2}',),
        (b'{"a": "line\nend"}',),
        (b'{"a": NaN}',),
        (b"  ",),
        (b'{"a": {"b": [1, {"c": "}"}]}}',),
    ]
    df = spark.createDataFrame(rows, "data binary")
    got = [r[0] for r in df.select(payload_reason(F.col("data"))).collect()]
    assert got == ["empty", None, "not_object", "not_object", "not_object", "not_object", "malformed", "malformed", None, *["malformed"] * 8, None]


def test_numbers_keep_their_text(spark):
    text = """{"a": 1.50, "b": "x 1.5, 2.0 \\" 3.1", "c": {"d": [1.10, 2, -0, 1e5, {"e": "{1.0}"}]}, "n": 12345678901234567890.123, "i": 5, "t": " 7.0 "}"""
    names = T.StructType([T.StructField(name, T.LongType() if name == "i" else T.StringType()) for name in "abcnitz"])
    long_text = json.dumps({"a": "\n1.0" * 100_000, "b": 2})
    rows = spark.createDataFrame([(text,), (long_text,), ("{}",), (None,)], "text string").select(decode_object(F.col("text"), names).alias("found")).collect()
    expected = ("1.50", 'x 1.5, 2.0 " 3.1', '{"d":[1.10,2,-0,1e5,{"e":"{1.0}"}]}', "12345678901234567890.123", 5, " 7.0 ", None)
    assert tuple(rows[0]["found"]) == expected
    assert tuple(rows[1]["found"]) == ("\n1.0" * 100_000, "2", None, None, None, None, None)
    assert tuple(rows[2]["found"]) == (None,) * 7 and rows[3]["found"] is None


def test_only_objects_are_postings(spark):
    body = """{"jobs": [{"title": 1.50}, "{\\"title\\": 1}", " \\n{\\"title\\": 2}", 5.0, null, [{"title": 3}], {"title": "{4.0}", "city": {"x": ["{", 2.0]}}]}"""
    pages = spark.createDataFrame([(1, 0, 200, body)], "page_id long, page_no int, http_status int, body string")
    rows = explode_postings(pages).orderBy("element_no").select("title", "city").collect()
    assert [tuple(r) for r in rows] == [("1.50", None), *[(None, None)] * 5, ("{4.0}", '{"x":["{",2.0]}')]


def test_utc_day_does_not_follow_the_session_time_zone(spark):
    moments = spark.createDataFrame([(-1,), (0,), (86_399_999_999,), (86_400_000_000,), (None,)], "micros bigint")
    days = moments.select(utc_day(F.timestamp_micros("micros")).cast("string"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in days.collect()] == ["1969-12-31", "1970-01-01", "1970-01-01", "1970-01-02", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_criteria_of_deep_pages_and_text_with_signs():
    item = '<li class="description__job-criteria-item"><h3>Experience</h3><span>5 < 6 years &amp; more</span></li>'
    expected = [{"key": "Experience", "value": "5 < 6 years & more"}]
    assert criteria_pairs("<div>" * 5000 + item) == expected
    assert criteria_pairs(item + "<b>" * 5000 + "text") == expected


def test_shingles_are_hashed_on_workers_without_the_package(tmp_path):
    """What is sent to a worker holds all it needs."""
    from pyspark import cloudpickle

    from jobflow.operators.similarity import band_keys, shingle_hashes

    sent = tmp_path / "function"
    sent.write_bytes(cloudpickle.dumps(lambda text: len(band_keys(shingle_hashes(text)))))
    code = f"import pickle; assert pickle.load(open({str(sent)!r}, 'rb'))('one two three four five six ' * 9) > 0"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=tmp_path, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})


def test_search_terms(spark):
    rows = [
        ("Tel Aviv", "TEL", True),
        ("abc", "a_c", True),
        ("a\\b", "a\\b", True),
        ("O'Fallon", "o'fallon", True),
        ("anything", "", True),
        ("x", None, None),
        (None, "", None),
        ("100% remote", "0%r", True),
        ("ab", "a%c", False),
    ]
    df = spark.createDataFrame(rows, "text string, term string, expected boolean")
    for text, term, expected, got in df.select("*", term_matches(F.col("text"), F.col("term"))).collect():
        assert got == expected, (text, term)
    literal = df.select(term_matches(F.col("text"), F.col("term"), wildcards=False)).collect()
    assert literal[1][0] is False


def test_criteria_edge_cases():
    assert criteria_pairs('<li class="x description__job-criteria-item"><h3>\n Employment type\n</h3><span> Full-time </span></li>') == [
        {"key": "Employment type", "value": "Full-time"}
    ]
    assert criteria_pairs('<li class="description__job-criteria-item"><h3>F</h3><span><b>R&amp;D</b></span></li>') == [
        {"key": "F", "value": "R&D"}
    ]
    for skipped in [
        '<li class="description__job-criteria-item"><h3>A</h3><span>a <b>b</b></span></li>',
        '<li class="description__job-criteria-item"><h3>A</h3><span></span></li>',
        '<li class="description__job-criteria-item"><h3>A</h3></li>',
        '<li class="description__job-criteria-item-x"><h3>A</h3><span>v</span></li>',
        '<ul class="nav"><li class="nav"><h3>Skip</h3><span>me</span></li></ul>',
        "<div><p>untidy <b>html</div>",
        None,
    ]:
        assert criteria_pairs(skipped) == []
    twice = criteria_pairs(
        '<li class="description__job-criteria-item"><h3>A</h3><span>1</span></li>'
        '<li class="description__job-criteria-item"><h3>A</h3><span>2</span></li>'
    )
    assert [p["value"] for p in twice] == ["1", "2"]


def test_json_keys_are_case_sensitive(spark):
    from jobflow.functions.payload import decode_object
    from jobflow.schemas import string_struct

    df = spark.createDataFrame([(b'{"Title": "x", "title2": 1, "Employment type": 5, "salary": {"min": 1}}',)], "data binary")
    row = df.select(decode_object(F.col("data"), string_struct(["title", "Employment type", "salary"])).alias("p")).first().p
    assert row["title"] is None and row["Employment type"] == "5"
    assert json.loads(row["salary"]) == {"min": 1}


def test_country_lines_from_a_file(spark):
    import tempfile

    from jobflow.operators.country import country_rows, parse_country_lines
    from jobflow.sources.country import read_country_lines

    # A made-up country file with quoting, a blank line, a short line and a repeated code.
    text = 'Name,Code\nAlpha,AA\n"Beta, The",BB\n\nNamaru,NA\nOnly a name\n"Say ""Hi""",SH \nAlpha Two,AA\n'
    path = tempfile.mkdtemp(prefix="jobflow-country-") + "/countries.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    rows = {tuple(r) for r in country_rows(parse_country_lines(read_country_lines(spark, path))).collect()}
    assert rows == {("AA", "Alpha Two"), ("BB", "Beta, The"), ("NA", "Namaru"), ("SH", 'Say "Hi"')}


def test_record_envelope_from_source_columns(spark):
    from jobflow.sources.streams import to_envelope

    df = spark.createDataFrame([(b"{}", b"k", 3)], "value binary, key binary, offset long")
    out = to_envelope(df)
    assert out.columns == ["data", "partition_key", "seq"]
    assert out.first().partition_key == "k"


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from jobflow.operators.joins import broadcast_if_small

    short = spark.createDataFrame([(i, "a") for i in range(5)], "id int, term string")
    long_text = spark.createDataFrame([(i, "x" * 1000) for i in range(5)], "id int, term string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(broadcast_if_small(short, max_rows=5, max_bytes=1000))
    assert not hinted(broadcast_if_small(short, max_rows=4, max_bytes=1000))
    assert not hinted(broadcast_if_small(long_text, max_rows=5, max_bytes=1000))
    empty = short.where("id < 0")
    assert hinted(broadcast_if_small(empty, max_rows=5, max_bytes=1000))


def test_posting_key_tells_apart_rows_that_differ_in_where_a_null_sits(spark):
    from jobflow.operators.search import posting_key
    from jobflow.schemas import LAKE_COLUMNS

    schema = ", ".join(f"{c} string" for c in LAKE_COLUMNS)
    # Made-up postings: the same values shifted between two columns, and an exact copy.
    a = ("T", None, "d", "u", None, "c", "co", "e", "n", "k")
    b = ("T", "d", None, "u", None, "c", "co", "e", "n", "k")
    df = spark.createDataFrame([a, b, a], schema)
    keys = [r.k for r in df.select(posting_key().alias("k")).collect()]
    assert keys[0] == keys[2]
    assert keys[0] != keys[1]


def test_band_keys_of_a_long_text_take_little_memory():
    import tracemalloc

    import numpy as np

    from jobflow.operators.similarity import band_keys

    shingles = np.arange(50_000, dtype=np.uint64)
    tracemalloc.start()
    keys = band_keys(shingles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    assert (keys == band_keys(shingles[::-1])).all() and (keys != band_keys(shingles[25_000:])).any()
