import pytest

#: One document per odd case: null and blank texts, repeated rows, ties and a very long text.
ODD = [(1, None, "en", "s"), (2, "", None, "s"), (3, " \n\t ", "en", None), (4, "Same words here again today", "en", "s"),
       (5, "Same words here again today", "en", "s"), (5, "Same words here again today", "en", "s"),
       (None, "A text without a key", "en", "s"), (7, "w%d " * 3 % (1, 2, 3) + "long " * 60000, "xx", "s")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    # The extra columns have the names that operators add.
    names = ["n_words", "toxicity", "is_toxic", "fingerprint", "quality_score", "token_ids", "votes", "n_replaced", "hit_spans", "n_tokens"]
    rows = [(*r, len(r[1] or ""), *["x"] * len(names)) for r in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in names))
