"""Every query that has reference SQL must return the same rows as DuckDB over the same files."""

import pytest

from lakeloom.plans import rentals, reviews, rides, warehouse
from tests.compare import assert_same, data_dir

CASES = [
    (mod, name)
    for mod in (rentals, reviews, rides, warehouse)
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, "run_" + name[:-4].lower())
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, scale, mod, name):
    root = data_dir(scale)
    df = getattr(mod, "run_" + name[:-4].lower())(spark, root)
    assert_same(df, getattr(mod, name), root)


def test_every_query_module_has_cases():
    assert len(CASES) >= 40
