"""Test row deduplication by key."""

from subledger.operators.dedupe import keep_first_per_key
from tests.comparing import values


def test_keeps_entire_first_row_per_key_with_nulls_and_duplicates(spark):
    df = spark.sql("""SELECT * FROM VALUES
            ('a', 2, 'k1'), ('z', 1, 'k1'), ('z', 1, 'k1'),
            ('a', 1, 'k2'), ('z', NULL, 'k2'),
            ('a', 5, NULL), (NULL, 4, NULL),
            ('', 9, '')
        AS rows(text, place, id)""")
    deduplicated = keep_first_per_key(df, ["id"], ["place"])
    assert deduplicated.columns == df.columns
    assert values(deduplicated, "id", "place", "text") == [
        (None, 4, None),
        ("", 9, ""),
        ("k1", 1, "z"),
        ("k2", None, "z"),
    ]
    assert keep_first_per_key(df.filter("false"), ["id"], ["place"]).count() == 0
