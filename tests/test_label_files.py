"""Label tables delivered as CSV files. All rows are made up for these tests."""

import pytest

from voxspark.catalog import LABEL_COLUMNS
from voxspark.plans.label_import import import_labels

ZEROS = {c: "0.0" for c in LABEL_COLUMNS}


def write(path, columns, rows):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set(',"\n') else v
    path.write_text("\n".join([",".join(columns), *(",".join(quoted(r.get(c, "")) for c in columns) for r in rows)]) + "\n")


def test_columns_are_found_by_name_in_each_file(spark, tmp_path):
    one = ["series_uid", "note", *LABEL_COLUMNS, "labeled_at"]
    write(tmp_path / "a.csv", one, [
        {"series_uid": " s1 ", **ZEROS, "acom": "1", "note": 'two\nlines, and a "quote"', "labeled_at": "2024-01-01 00:00:00.000002"},
        {"series_uid": "s1", **ZEROS, "labeled_at": "2024-01-01 00:00:00.000001"},
        {"series_uid": "s2", **ZEROS, "acom": "maybe"}, {"series_uid": "s3", **ZEROS, "acom": " NA "}, {"series_uid": "None", **ZEROS}])
    write(tmp_path / "b.csv", list(reversed(one)), [{"series_uid": "s4", **ZEROS, "left_mca": "1e0"}])
    got = import_labels(spark, [str(tmp_path)], f"{tmp_path}/_unread").collect()
    assert {(r.series_uid, r.acom, r.left_mca, r.right_mca) for r in got} == {("s1", 1.0, 0.0, 0.0), ("s4", 0.0, 1.0, 0.0)}
    unread = spark.read.parquet(f"{tmp_path}/_unread").collect()
    assert [(r.series_uid, r.label, r.value) for r in unread] == [("s2", "acom", "maybe")] and unread[0].file.endswith("a.csv")


def test_a_missing_label_column_is_an_error(spark, tmp_path):
    write(tmp_path / "a.csv", ["series_uid", *LABEL_COLUMNS[1:]], [{"series_uid": "s"}])
    with pytest.raises(ValueError, match=LABEL_COLUMNS[0]):
        import_labels(spark, [str(tmp_path)])
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        import_labels(spark, [f"{tmp_path}/empty"])
