"""Themes of low-score reviews against hand-sorted texts and plain counting."""

from collections import Counter, defaultdict

import pytest
import regex

from lakeloom import schemas
from lakeloom.plans import review_themes, reviews
from tests.compare import data_dir

# Reviews made up for this test, with the themes a reader would name.
TEXTS = {
    "It CRASHES after the update, and too many ads!": ["crashes", "adverts"],
    "Address book added, adios": ["other"],
    "Doesn’t work since Monday": ["not working"],
    "Sehr gut, aber die größte Datei lädt nicht": ["not working"],
    "Très bien, mais trop de pubs": ["adverts"],
    "Logged out again, lost my drafts": ["sign-in", "lost data"],
    "Good": ["other"],
    "...": ["other"],
    " 　\n": ["no text"],
    "": ["no text"],
    None: ["no text"],
    "x" * 200_000 + " battery": ["battery and storage"],
}


def made_up(spark, rows):
    blank = dict.fromkeys(schemas.APP_REVIEWS.names)
    return spark.createDataFrame([tuple({**blank, **r}.values()) for r in rows], schemas.APP_REVIEWS)


def test_texts_get_their_themes(spark):
    rows = [{"review_id": str(i), "content": text, "score": 1 + i % 2} for i, text in enumerate(TEXTS)]
    rows += [rows[0], {"review_id": "kept", "content": "ads", "score": 3}, {"review_id": "none", "content": "ads", "score": None}]
    got = review_themes.low_reviews_by_theme(made_up(spark, rows)).collect()
    assert len(got) == len(TEXTS) and {r.content: r.themes for r in got} == TEXTS


def test_no_reviews(spark):
    assert review_themes.theme_report(review_themes.low_reviews_by_theme(made_up(spark, []))).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_counts(spark, scale):
    found = review_themes.low_reviews_by_theme(reviews._reviews(spark, data_dir(scale))).collect()
    likes, words, size = Counter(), defaultdict(Counter), Counter()
    for r in found:
        for theme in r.themes:
            size[theme] += 1
            likes[theme] += r.thumbs_up_count or 0
            words[theme].update(set(regex.findall(r"\p{L}{4,}", (r.content or "").lower())))
    top = lambda c: [w for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:5]]
    expected = [(t, n, n / len(found), likes[t], top(words[t])) for t, n in sorted(size.items(), key=lambda x: (-x[1], x[0]))]
    assert [tuple(r) for r in review_themes.run_reviews_themes(spark, data_dir(scale)).collect()] == expected
