"""Matching many requests to many postings."""

import itertools
import re
from pathlib import Path

from jobflow.config import shared_dir
from jobflow.operators import search
from jobflow.schemas import LAKE_COLUMNS


def lake_of(spark, rows):
    """Postings with only a url, a city and a description."""
    columns = ", ".join(f"{c} string" for c in LAKE_COLUMNS)
    empty = dict.fromkeys(LAKE_COLUMNS)
    return spark.createDataFrame([tuple((empty | row).values()) for row in rows], columns)


def test_matches_are_not_stored(spark):
    """Each of 40 searches finds each of 100 postings; only the two sides are stored."""
    words = [f"word{i:02}" for i in range(40)]
    lake = lake_of(spark, [{"detail_url": f"u{i}", "city": "Town", "description": " ".join(words)} for i in range(100)])
    requests = spark.createDataFrame([("town", word) for word in words], "location string, description string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    matches = search.match_requests(requests, lake)
    stored = [str(file) for file in set(folder.rglob("*.parquet")) - before]
    assert matches.count() == 4000
    assert sum(spark.read.parquet(file).count() for file in stored) < 400


def test_much_searched_city_is_split(spark, monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_PER_PART", 3)
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 20)
    lake = lake_of(spark, [{"detail_url": f"u{i}", "city": "Town", "description": "sql"} for i in range(20)])
    requests = spark.createDataFrame([(i, "town", "sql") for i in range(10)], "id int, location string, description string")
    matches = search.match_requests(requests, lake, carry=("detail_url",))
    assert matches.rdd.getNumPartitions() == 10
    found = sorted((row["id"], row["p_detail_url"]) for row in matches.collect())
    assert found == sorted(itertools.product(range(10), [f"u{i}" for i in range(20)]))


def test_counts_by_city_and_keyword(spark):
    """Postings are counted per search; searches without matches or terms keep a 0."""
    rows = [("Town", "sql", "Full"), ("Town", "SQL and java", "Full"), ("Old Town", "sql", "Part"), ("Lake", "java", "Part")]
    lake = lake_of(spark, [{"detail_url": f"u{i}", "city": city, "description": text, "employment_type": kind} for i, (city, text, kind) in enumerate(rows)])
    requests = spark.createDataFrame([("town", "sql"), ("town", "sql"), ("", "java"), ("lake", "sql"), (None, "sql")], "location string, description string")
    counts = search.match_counts(requests, lake.union(lake)).collect()
    assert sorted(map(tuple, counts), key=str) == sorted([("town", "sql", 3), ("town", "sql", 3), ("", "java", 2), ("lake", "sql", 0), (None, "sql", 0)], key=str)
    by_type = search.match_counts(requests.distinct().where("description = 'sql' AND location = 'town'"), lake, by=("employment_type",)).collect()
    assert sorted(map(tuple, by_type)) == [("town", "sql", "Full", 2), ("town", "sql", "Part", 1)]
