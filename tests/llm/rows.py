"""Small tables with odd rows, made up for the tests."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, shard string, copy string, kept string"


def documents(spark, texts):
    """Documents with these texts, ids from 0, and extra columns whose names operators use, too."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark, texts=()):
    """The same with nulls, an empty text, a repeated row and a row of nulls only."""
    rows = [(i, t, None, None if i % 2 else "s", None, None, None, None) for i, t in enumerate(texts)]
    rows += [(100, None, "en", "s", 0, "x", "y", "z"), (101, "", "en", None, None, None, None, None),
             (102, "twice the same", "en", "s", 14, "x", "y", "z"), (102, "twice the same", "en", "s", 14, "x", "y", "z"),
             (None,) * 8]
    return spark.createDataFrame(rows, DOCUMENT)
