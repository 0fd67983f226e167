"""Each job whose result SQL can state is compared with that SQL run by DuckDB."""

import pytest

from jobflow.plans import  feed, search


def test_city_terms_of_every_length(spark):
    """Short terms, wildcards and empty terms against a test of every pair."""
    import re

    from jobflow.operators.search import city_matches

    cities = ["", "a", "ab", "port avon", "saint-b_x", "100% ville", "naïve", "\\b", "x\ny"]
    terms = ["", "a", "b_", "%", "_", "__", "port", "t a", "a%n", "%b", "ï", "\\", "b\\_x", "__________", "ort%on", "\n", "zzz"]
    found = city_matches(
        spark.createDataFrame([(c,) for c in cities], "city_key string"), spark.createDataFrame([(t,) for t in terms], "location_term string")
    )
    wild = {"%": ".*", "_": "."}
    expected = {
        (c, t) for c in cities for t in terms if re.search("".join(wild.get(x, re.escape(x)) for x in t), c, re.DOTALL)
    }
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
