"""Small tables that tests build, with odd rows: nulls, empty texts, copies and a very long text."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    prose = "the river runs past the old mill and the quiet fields where the children used to play before the long winter came to the valley"
    rows = [(1, prose), (2, prose), (3, prose.replace("quiet", "green")), (4, None), (5, ""), (6, " \n\t "), (7, "word"), (8, "Ünïcode ÇA va " * 3),
            (9, "long " * 40_000), (7, "word"), (None, prose), (None, None), (10, "a b c d e f g h i a b c d e f g h x y z")]
    return spark.createDataFrame([(i, t, "clash", 0.5, 1) for i, t in rows], "doc_id long, text string, score string, contamination double, n_chars long")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
