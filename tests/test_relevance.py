"""Ranking when candidates are scored in many tasks."""

import os

from jobflow.operators import relevance as operators
from jobflow.plans import relevance
from tests.oracle import assert_same_rows


def test_ranks_hold_after_a_first_look(spark, data_dir, monkeypatch):
    """Half of the urls show which scores can make the top; ties included."""
    monkeypatch.setattr(operators, "FIRST_LOOK", 2)
    monkeypatch.setattr(operators, "POSTINGS_PER_TASK", 500)
    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(relevance.ranked_search(spark, root), root, relevance.RANKED_SEARCH_SQL)


def test_postings_behind_the_last_are_left_out_before_urls_are_sorted(spark, data_dir):
    plan = relevance.ranked_search(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("min(struct(rank_by") < plan.index("LeftOuter")
