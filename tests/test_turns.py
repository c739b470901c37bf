"""One refresh at a time: refusing, waiting, taking over from a run that was killed."""

from __future__ import annotations

import pytest

from quotelake.plans.layers import full_refresh
from quotelake.plans.lease import TablesBusy, exclusive
from quotelake.sources.tables import loaded_files, read_parquet
from tests.fixtures import golden


def test_a_second_run_is_refused_while_one_is_active(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]
    with exclusive(spark, paths[0]), pytest.raises(TablesBusy):
        full_refresh(spark, *golden(spark), *paths, load_id=1)
    full_refresh(spark, *golden(spark), *paths, load_id=1)


def test_a_failed_run_gives_its_turn_back(spark, scratch_dir):
    with pytest.raises(ValueError), exclusive(spark, scratch_dir):
        raise ValueError
    with exclusive(spark, scratch_dir):
        pass


def test_a_killed_run_blocks_only_until_its_turn_expires(spark, scratch_dir):
    with pytest.raises(SystemExit), exclusive(spark, scratch_dir, expiry=3) as killed:
        raise SystemExit
    with pytest.raises(TablesBusy), exclusive(spark, scratch_dir, expiry=3):
        pass
    with exclusive(spark, scratch_dir, wait=30, expiry=3) as turn:
        turn.check()
        with pytest.raises(TablesBusy):
            killed.check()


def test_files_of_a_run_killed_before_its_log_load_once(spark, scratch_dir, monkeypatch):
    from quotelake.plans import layers

    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]

    def killed(*args):
        raise SystemExit

    with monkeypatch.context() as m, pytest.raises(SystemExit):
        m.setattr(layers, "log_loaded_files", killed)
        full_refresh(spark, *golden(spark), *paths, load_id=1, expiry=2)
    rows = read_parquet(spark, paths[0]).count()
    assert rows > 0 and [r.append_id for r in loaded_files(spark, paths[0]).collect()] == [1]
    full_refresh(spark, *golden(spark), *paths, load_id=2, wait=30, expiry=2)
    assert read_parquet(spark, paths[0]).count() == rows


def test_files_of_a_run_killed_before_its_append_are_loaded_by_the_next(spark, scratch_dir, monkeypatch):
    from quotelake.plans import layers

    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]

    def killed(*args):
        raise SystemExit

    with monkeypatch.context() as m, pytest.raises(SystemExit):
        m.setattr(layers, "append_files", killed)
        full_refresh(spark, *golden(spark), *paths, load_id=1, expiry=2)
    full_refresh(spark, *golden(spark), *paths, load_id=2, wait=30, expiry=2)
    assert read_parquet(spark, paths[0]).where("load_id = 2").count() > 0
