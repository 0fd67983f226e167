"""Jobs without SQL checked against plain Python over the collected tables."""

import json
import os
from collections import Counter

import pytest

from jobflow.functions.html import criteria_pairs
from jobflow.plans import pages
from jobflow.sources.tables import read_table
from tests.oracle import as_multiset

FIELDS = ["title", "date_posted", "description", "detail_url", "country", "state", "city", "company_name", "source", "location"]


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def python_raw_postings(api_rows):
    out = []
    for r in api_rows:
        if r.http_status != 200 or not r.body:
            continue
        try:
            page = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(page, dict) or not isinstance(page.get("jobs"), list):
            continue
        for i, job in enumerate(page["jobs"]):
            job = job if isinstance(job, dict) else {}
            out.append((r.page_id, r.page_no, i, r.fetched_at, {f: _text(job.get(f)) for f in FIELDS}))
    return out


def python_page_criteria(page_rows):
    latest = {}
    for r in page_rows:
        if r.http_status == 200 and (r.url not in latest or r.fetched_at > latest[r.url][0]):
            latest[r.url] = (r.fetched_at, r.html)
    merged = {}
    for url, (_, html) in latest.items():
        last = {}
        for pair in criteria_pairs(html):
            last[pair["key"]] = pair["value"]
        merged[url] = sorted(last.items())
    return merged


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return root, read_table(spark, root, "api_pages").collect(), read_table(spark, root, "detail_pages").collect()


def test_scrape_postings_equals_python(spark, tables):
    root, api_rows, page_rows = tables
    crit = python_page_criteria(page_rows)
    expected = []
    for page_id, _, i, _, p in python_raw_postings(api_rows):
        c = crit.get(p["detail_url"], [])
        et = dict(c).get("Employment type")
        keep = [p[f] for f in FIELDS if f not in ("source", "location")]
        expected.append((page_id, i, *keep, et, tuple(c)))
    got = [
        (*r[:11], tuple((x.key, x.value) for x in r.criteria)) for r in pages.scrape_postings(spark, root).collect()
    ]
    assert Counter(got) == Counter(expected)


def test_ingest_batch_end_to_end_equals_python(spark, tables):
    root, api_rows, page_rows = tables
    crit = python_page_criteria(page_rows)
    codes = [(r.code, r.name) for r in read_table(spark, root, "country_codes").collect()]
    expected = []
    for page_id, _, i, fetched_at, p in python_raw_postings(api_rows):
        et = dict(crit.get(p["detail_url"], [])).get("Employment type")
        base = [p[f] for f in ("title", "date_posted", "description", "detail_url", "state", "city", "company_name")]
        hits = [(n, c) for c, n in codes if p["country"] is not None and c == p["country"]] or [(None, None)]
        for name, code in hits:
            expected.append((page_id, i, *base, et, name, code, fetched_at.date()))
    got = [tuple(r) for r in pages.ingest_batch_end_to_end(spark, root).collect()]
    assert as_multiset(got) == as_multiset(expected)


def test_criteria_headings_equal_python(spark, tables):
    root, _, page_rows = tables
    pages_with, items, values = Counter(), Counter(), {}
    for r in page_rows:
        pairs = criteria_pairs(r.html)
        for key in {p["key"] for p in pairs}:
            pages_with[key] += 1
        for p in pairs:
            items[p["key"]] += 1
            values.setdefault(p["key"], set()).add(p["value"])
    expected = {(k, pages_with[k], items[k], len(values[k])) for k in items}
    assert {tuple(r) for r in pages.criteria_headings(spark, root).collect()} == expected
