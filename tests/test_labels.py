"""Label cleaning: the drop report adds up, on the odd tables and on hand-made rows."""

import os

from voxspark.catalog import LABEL_COLUMNS
from voxspark.operators.labels import clean_labels, clean_labels_report
from voxspark.sources.tables import SERIES_LABELS, read_table


def test_report_adds_up_on_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        raw = read_table(spark, os.path.join(data_root, folder), "series_labels")
        r = clean_labels_report(raw).first()
        assert r["rows_in"] == raw.count()
        assert r["rows_out"] == clean_labels(raw).count()
        assert r["dropped_no_id"] + r["dropped_missing_label"] + r["dropped_repeat_or_conflict"] + r["rows_out"] \
            == r["rows_in"]
        assert min(r["dropped_no_id"], r["dropped_missing_label"], r["dropped_repeat_or_conflict"]) >= 0


def test_report_on_hand_made_rows(spark):
    ok = [0.0] * len(LABEL_COLUMNS)
    nan = [float("nan")] + [0.0] * (len(LABEL_COLUMNS) - 1)
    # Made-up label rows: a good one, its exact repeat, a missing id and a NaN label.
    rows = [("2.25.1", 60, "F", "CTA", *ok, None), ("2.25.1", 60, "F", "CTA", *ok, None),
            (None, 50, "M", "MRA", *ok, None), ("2.25.2", 40, "M", "MRA", *nan, None)]
    raw = spark.createDataFrame(rows, SERIES_LABELS)
    r = clean_labels_report(raw).first()
    assert (r["rows_in"], r["dropped_no_id"], r["dropped_missing_label"], r["rows_out"]) == (4, 1, 1, 1)
    assert r["dropped_repeat_or_conflict"] == 1


def test_latest_row_wins_and_conflicts_drop(spark):
    import datetime as dt

    zero = [0.0] * len(LABEL_COLUMNS)
    one = [1.0] + [0.0] * (len(LABEL_COLUMNS) - 1)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up label rows: "a" is relabelled later, "b" disagrees with itself at its latest
    # time, "c" has two latest rows that agree, one with a missing age.
    rows = [("a", 60, "F", "CTA", *one, t1), ("a", 61, "F", "CTA", *zero, t2),
            ("b", 50, "M", "MRA", *zero, t1), ("b", 50, "M", "MRA", *zero, t2), ("b", 50, "M", "MRA", *one, t2),
            ("c", None, "F", "CTA", *one, t2), ("c", 70, "F", "CTA", *one, t2)]
    got = {r["series_uid"]: r for r in clean_labels(spark.createDataFrame(rows, SERIES_LABELS)).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"]["patient_age"] == 61 and got["a"][LABEL_COLUMNS[0]] == 0.0
    assert got["c"]["patient_age"] == 70 and got["c"][LABEL_COLUMNS[0]] == 1.0
