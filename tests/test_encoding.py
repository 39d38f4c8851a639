import pytest

from riskloom.operators.cleaning import exclude_value
from riskloom.operators.encoding import (
    fit_vocabulary,
    collect_indicator_categories,
    one_hot,
    ordinal_encode,
)
from riskloom.sources.tables import overwrite_table


@pytest.mark.parametrize("max_inline", [1000, 2])
def test_ordinal_codes_follow_code_point_order_whether_inlined_or_joined(
    frame, max_inline
):
    train_values = ["b", "B", "", None, "\N{FULLWIDTH TILDE}", "\N{ROCKET}", "b"]
    train_df = frame([(value,) for value in train_values], "job string")
    vocabulary = fit_vocabulary(train_df, ["job"], max_inline=max_inline)
    df = frame(enumerate([*train_values, "new", "missing"]), "id int, job string")
    encoded_df = ordinal_encode(df, vocabulary, ["job"], max_inline=max_inline)
    assert encoded_df.dtypes == [("id", "int"), ("job", "int")]
    assert [row.job for row in sorted(encoded_df.collect())] == [
        2,
        1,
        0,
        3,
        4,
        5,
        2,
        -1,
        3,
    ]


def test_colliding_one_hot_column_names_stay_distinct_when_written(frame, out_dir):
    train_values = ["Clerk", "Clerk ", "clerk", "v2.0 `${x}`", None]
    vocabulary = fit_vocabulary(
        frame([(value,) for value in train_values], "job string"), ["job"], "nan"
    )
    df = frame(enumerate([*train_values, "unseen"]), "id int, job string")
    stored_df = overwrite_table(
        one_hot(df, collect_indicator_categories(vocabulary)), out_dir, "encoded"
    )
    indicator_columns = [
        "job_Clerk",
        "job_Clerk__2",
        "job_clerk__3",
        "job_nan",
        "job_v2.0_`$__{x}`",
    ]
    assert stored_df.columns == ["id", *indicator_columns]
    assert [row[1:] for row in sorted(stored_df.collect())] == [
        (1, 0, 0, 0, 0),
        (0, 1, 0, 0, 0),
        (0, 0, 1, 0, 0),
        (0, 0, 0, 0, 1),
        (0, 0, 0, 1, 0),
        (0, 0, 0, 0, 0),
    ]


def test_excluding_a_value_keeps_nulls(frame):
    df = frame([("XNA",), ("xna",), (None,)], "gender string")
    assert exclude_value(df, "gender", "XNA").collect() == [("xna",), (None,)]
