"""Sets of tables that change together: readers see the old set or the new one, never a mixture."""

import pytest

from tierflow.session import new_run_dir
from tierflow.sources.releases import Release, current_release
from tierflow.sources.storage import Warehouse


@pytest.fixture()
def wh(spark):
    root = new_run_dir(spark, "release")
    return Warehouse(spark, root, prefix=f"r{root.rsplit('-', 1)[-1]}_")


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id int")


def _read(wh, table):
    return sorted(r.id for r in wh.read("gold", table).collect())


def _write(wh, *values):
    release = Release(wh, "gold")
    release.write("dim", _rows(wh.spark, *values))
    release.write("fact", _rows(wh.spark, *values))
    release.write("log", _rows(wh.spark, *values), add=True)
    return release


def test_tables_replace_or_add_rows_by_release(wh):
    assert current_release(wh, "gold") == 0
    for values in ((1, 2), (2, 3), ()):
        _write(wh, *values).publish()
        assert _read(wh, "dim") == _read(wh, "fact") == list(values)
    assert _read(wh, "log") == [1, 2, 2, 3]
    assert current_release(wh, "gold") == 3


@pytest.mark.parametrize("broken_step", range(12))
def test_stop_at_any_step_leaves_one_consistent_set(wh, monkeypatch, broken_step):
    _write(wh, 1, 2).publish()
    release, steps = _write(wh, 3), []

    def stop_at(fn):
        def step(*args, **kwargs):
            if len(steps) == broken_step:
                raise ConnectionError("made up: the catalog cannot be reached")
            steps.append(fn)
            return fn(*args, **kwargs)
        return step

    with monkeypatch.context() as patched:  # every change of the catalog goes through these
        patched.setattr(type(wh.spark), "sql", stop_at(type(wh.spark).sql))
        patched.setattr(Warehouse, "write_version", stop_at(Warehouse.write_version))
        try:
            release.publish()
            done = True
        except ConnectionError:
            done = False
    seen = [3] if done else [1, 2]
    assert _read(wh, "dim") == _read(wh, "fact") == seen
    assert _read(wh, "log") == ([1, 2, 3] if done else [1, 2])
    _write(wh, 4, 5).publish()  # the next release takes the place of the one that was never shown
    assert _read(wh, "dim") == _read(wh, "fact") == [4, 5]
    assert _read(wh, "log") == ([1, 2, 3, 4, 5] if done else [1, 2, 4, 5])


def test_plain_table_and_new_columns(wh, spark):
    wh.refresh_table(_rows(spark, 7), "gold", "dim")
    _write(wh, 1).publish()
    assert _read(wh, "dim") == [1]
    release = Release(wh, "gold")
    release.write("dim", spark.createDataFrame([(2, "b")], "id int, name string"))
    release.publish()
    assert [tuple(r) for r in wh.read("gold", "dim").collect()] == [(2, "b")]
    assert _read(wh, "fact") == []  # a table that a release leaves out has no rows in it
    with pytest.raises(ValueError):
        wh.stream_folder("gold", "dim", spark.createDataFrame([], "id int").schema)
