from voxspark.sources.tables import BATCH_LOSSES
from voxspark.streaming.history import epoch_loss_stream, epoch_losses


def _write(spark, rows, folder, mode="append"):
    spark.createDataFrame(rows, BATCH_LOSSES).coalesce(1).write.mode(mode).parquet(folder)


def test_batches_write_only_the_epochs_they_change(spark, tmp_path):
    source, work = str(tmp_path / "losses"), str(tmp_path / "work")
    _write(spark, [(1, 0, 0, 2, 0.5), (1, 1, 0, 4, 0.25)], source)
    assert epoch_losses(epoch_loss_stream(spark, source, work)).count() == 2
    _write(spark, [(1, 1, 1, 4, 0.75)], source)
    out = epoch_loss_stream(spark, source, work)
    assert sorted(map(tuple, epoch_losses(out).collect())) == [(1, 0, 0.5, 1), (1, 1, 0.5, 2)]
    assert [out.read(before=v + 1).count() for v in out._done()][:2] == [2, 1]


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    source = str(tmp_path / "losses")
    for k in range(6):
        _write(spark, [(1, k % 2, k, 2, float(k))], source)
    out = epoch_loss_stream(spark, source, str(tmp_path / "work"))
    assert sorted(map(tuple, epoch_losses(out).collect())) == [(1, 0, 2.0, 3), (1, 1, 3.0, 3)]
    assert len(out._done()) == 1
