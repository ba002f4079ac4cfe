"""Queries whose rows are partly open, checked by their defining properties on the real tables."""

import collections
import datetime as dt
import json

import pytest

from lakeloom import schemas
from lakeloom.plans import reviews
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_short_comments_are_a_sub_multiset_of_the_right_size(spark, scale):
    root = data_dir(scale)
    served = reviews._served(spark, root)
    qualifying = collections.Counter(
        r.content for r in served.collect() if r.content is not None and len(r.content) < 5)
    got = collections.Counter(r.content for r in reviews.run_reviews_short_comments(spark, root).collect())
    assert sum(got.values()) == min(20, sum(qualifying.values()))
    assert not got - qualifying
    everything = collections.Counter(r.content for r in reviews.short_comments(served, limit=None).collect())
    assert everything == qualifying


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_parse_back_to_the_served_rows(spark, scale):
    root = data_dir(scale)
    served = [tuple(r) for r in reviews._served(spark, root).collect()]
    docs = [json.loads(r.document) for r in reviews.run_reviews_documents(spark, root).collect()]
    assert all(list(d) == schemas.CLEAN_REVIEWS.names for d in docs)

    def row(d):
        at = dt.datetime.fromisoformat(d["at"]) if d["at"] is not None else None
        return tuple(at if k == "at" else d[k] for k in schemas.CLEAN_REVIEWS.names)

    assert collections.Counter(map(row, docs)) == collections.Counter(served)
