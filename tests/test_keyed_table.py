import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from landgrid.operators import keyed_table
from landgrid.plans import incremental
from landgrid.plans.serving import run_backfill_serving_tables
from tests.oracle import assert_same_rows

ROW = "id long, value string, stamp int"


def rows(spark, *values):
    return spark.createDataFrame(list(values), ROW)


def held(spark, root):
    return sorted(tuple(r) for r in keyed_table.read(spark, root).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_each_day_equal_plain_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(incremental.run_incremental_loads(spark, tables), tables, incremental.INCREMENTAL_LOADS_SQL)


def test_a_stopped_run_goes_on_and_ends_with_the_same_table(spark, data_dir, scratch_dir, monkeypatch):
    tables, upsert, calls = os.path.join(data_dir, "sf0.001"), keyed_table.upsert, []

    def stops(*args, **kwargs):
        calls.append(args[3])
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return upsert(*args, **kwargs)

    monkeypatch.setattr(keyed_table, "upsert", stops)
    with pytest.raises(RuntimeError):
        incremental.run_incremental_loads(spark, tables, root=scratch_dir)
    found = incremental.run_incremental_loads(spark, tables, root=scratch_dir)
    assert len(calls) == len(set(calls)) + 1 and calls[2] == calls[3]
    assert_same_rows(found, tables, incremental.INCREMENTAL_LOADS_SQL)
    values = lambda df: sorted((repr(r) for r in df.drop("fast_api_sync").collect()))
    assert values(keyed_table.read(spark, scratch_dir)) == values(run_backfill_serving_tables(spark, tables))


def test_a_small_load_rewrites_only_its_parts(spark, scratch_dir):
    assert keyed_table.create(spark, scratch_dir, rows(spark, *[(i, "a", 0) for i in range(200)]), "id", parts=16)
    assert not keyed_table.create(spark, scratch_dir, rows(spark), "id")
    before, old = keyed_table.state(spark, scratch_dir), keyed_table.read(spark, scratch_dir)
    assert keyed_table.upsert(spark, scratch_dir, rows(spark, (7, "b", 1)), "one", stamps=("stamp",))
    after = keyed_table.state(spark, scratch_dir)
    assert sum(before.writes[p] != after.writes[p] for p in before.writes) == 1
    assert old.where("value = 'a'").count() == 200
    assert held(spark, scratch_dir) == sorted([(i, "a", 0) for i in range(200) if i != 7] + [(7, "b", 1)])


def test_changes_name_columns_and_skip_mere_stamps(spark, scratch_dir):
    keyed_table.create(spark, scratch_dir, rows(spark, (1, "a", 0), (2, None, 0), (3, "c", 0)), "id", parts=2)
    load = rows(spark, (1, "a", 9), (2, "b", 9), (4, None, 9))
    assert keyed_table.upsert(spark, scratch_dir, load, "x", stamps=("stamp",))
    assert not keyed_table.upsert(spark, scratch_dir, load, "x", stamps=("stamp",))
    assert keyed_table.upsert(spark, scratch_dir, rows(spark), "nothing")
    found = sorted(tuple(r) for r in keyed_table.changes(spark, scratch_dir).collect())
    assert found == [("x", 2, "updated", ["value"]), ("x", 4, "inserted", [])]
    assert held(spark, scratch_dir)[0] == (1, "a", 9)


def test_an_empty_table_takes_loads(spark, scratch_dir):
    keyed_table.create(spark, scratch_dir, rows(spark), "id")
    assert held(spark, scratch_dir) == [] and keyed_table.changes(spark, scratch_dir).count() == 0
    keyed_table.upsert(spark, scratch_dir, rows(spark, (1, "a", 0)), "x")
    assert held(spark, scratch_dir) == [(1, "a", 0)]


def test_no_load_is_lost_among_writers_at_once(spark, scratch_dir):
    keyed_table.create(spark, scratch_dir, rows(spark, (0, "start", 0)), "id", parts=4)
    loads = {f"load{n}": rows(spark, *[(100 * n + i, "own", n) for i in range(1, 21)], (0, f"load{n}", n)) for n in range(6)}
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(lambda load: keyed_table.upsert(spark, scratch_dir, loads[load], load), loads))
    now = held(spark, scratch_dir)
    assert len(now) == 6 * 20 + 1 and {r[2] for r in now} == set(range(6))
    assert set(keyed_table.state(spark, scratch_dir).loads) == set(loads)


def test_one_of_many_publishers_wins(spark, scratch_dir):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda n: keyed_table.publish(spark, f"{scratch_dir}/file", str(n)), range(40)))
    assert sum(won) == 1 and open(f"{scratch_dir}/file").read() == str(won.index(True))
    assert [name for name in os.listdir(scratch_dir) if not name.startswith(".")] == ["file"]
