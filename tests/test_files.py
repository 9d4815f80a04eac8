"""Listing of series frame files from a hand-made folder tree."""

from voxspark.sources.files import list_series_files


def test_listing_keeps_dcm_in_any_case(spark, tmp_path):
    root = tmp_path / "series"
    (root / "2.25.1" / "sub").mkdir(parents=True)
    (root / "2.25.2").mkdir()
    (root / "2.25.3").mkdir()
    (root / "2.25.1" / "a.dcm").write_bytes(b"aa")
    (root / "2.25.1" / "sub" / "b.DCM").write_bytes(b"bbbb")
    (root / "2.25.2" / "c.Dcm").write_bytes(b"c")
    (root / "2.25.2" / "notes.txt").write_bytes(b"n")
    (root / "2.25.3" / "x.dcmx").write_bytes(b"x")
    (root / "loose.dcm").write_bytes(b"r")
    got = sorted(tuple(r) for r in list_series_files(spark, str(root)).collect())
    assert got == [("2.25.1", "2.25.1/a.dcm", 2), ("2.25.1", "2.25.1/sub/b.DCM", 4), ("2.25.2", "2.25.2/c.Dcm", 1)]


def test_listing_leaves_the_files_to_the_tasks(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"s{k}" / "_tmp").mkdir(parents=True)
        (tmp_path / f"s{k}" / "a b%20.dcm").write_bytes(b"x" * (k % 3))
        (tmp_path / f"s{k}" / "_tmp" / "c.dcm").write_bytes(b"x")
    found = list_series_files(spark, str(tmp_path))
    assert found.inputFiles() == []
    assert sorted(r["path"] for r in found.collect()) == sorted(f"s{k}/a b%20.dcm" for k in range(40) if k % 3)
