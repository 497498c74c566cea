"""Stored tables that change while they are in use: compaction and key rotation, also when stopped halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telesure import session
from telesure.operators import keys
from telesure.plans import compaction, queries, rotation, store
from telesure.session import file_names, load, new_work_path, table_path
from telesure.sources import crypto


class Stopped(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stopped


def _ids(spark, path, service=None) -> list[int]:
    return sorted(r["EventID"] for r in store.read_store(spark, path, service).collect())


@pytest.fixture
def filled(spark, small_dir):
    """A store of three days with two batches merged in, the rows it holds, and events of a later batch."""
    telemetry = load(spark, small_dir, "telemetry").where("timastamp < '2026-03-04'").distinct().cache()
    path = f"{new_work_path(spark, 'store')}/events"
    store.init_store(telemetry.where("EventID % 4 < 2"), path)
    store.merge_events(spark, path, telemetry.where("EventID % 4 < 3"), "b1")
    store.merge_events(spark, path, telemetry.where("EventID % 8 < 4"), "b2")
    return path, telemetry


def _files(spark, path) -> dict:
    return {r["day"]: r["n_files"] for r in store.files_per_day(spark, path).collect()}


def test_compaction_keeps_rows_and_later_merges(spark, filled):
    path, telemetry = filled
    before, rows, batch = _files(spark, path), _ids(spark, path), _batch(spark, path, "b1")
    assert max(before.values()) > 1
    store.compact_store(spark, path)
    after = _files(spark, path)
    assert after == dict.fromkeys(before, 1)
    assert _ids(spark, path) == rows and _batch(spark, path, "b1") == batch != []
    store.compact_store(spark, path)
    assert _files(spark, path) == after
    assert {r["n_files"] for r in compaction.file_counts(spark, f"{path}/_event_index", "blk").collect()} == {1}
    store.merge_events(spark, path, telemetry.where("EventID % 4 < 3"), "b1")
    assert _ids(spark, path) == rows
    store.merge_events(spark, path, telemetry, "b3")
    store.compact_store(spark, path)
    assert _ids(spark, path) == sorted({r["EventID"] for r in telemetry.collect()})
    assert _files(spark, path) == after


def _batch(spark, path, name) -> list[int]:
    return sorted(r["EventID"] for r in store.read_store_batch(spark, path, name).collect())


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_filling_a_store_moves_each_row_once(spark, small_dir, monkeypatch):
    telemetry, written = load(spark, small_dir, "telemetry"), []
    write = store._write
    monkeypatch.setattr(store, "_write", lambda df, *args: (written.append(df), write(df, *args)))
    path = f"{new_work_path(spark, 'store')}/events"
    store.init_store(telemetry.unionByName(telemetry), path)
    assert _ids(spark, path) == sorted({r["EventID"] for r in telemetry.collect()})
    assert [_shuffles(df) for df in written] == [1]


def test_upload_batch_is_stored_before_it_is_merged(spark, small_dir):
    assert _shuffles(queries.upload_batch(spark, small_dir)) == 0


def test_stopped_compaction_changes_nothing(spark, filled, monkeypatch):
    path, telemetry = filled
    before, rows = _files(spark, path), _ids(spark, path)
    with monkeypatch.context() as m:
        m.setattr(compaction, "put_in_force", _stop)
        with pytest.raises(Stopped):
            store.compact_store(spark, path)
    assert _files(spark, path) == before and _ids(spark, path) == rows
    with monkeypatch.context() as m:
        m.setattr(compaction, "remove_own", _stop)
        with pytest.raises(Stopped):
            store.compact_store(spark, path)
    assert _ids(spark, path) == rows
    store.compact_store(spark, path)
    store.merge_events(spark, path, telemetry, "b3")
    assert len(_ids(spark, path)) == len({r["EventID"] for r in telemetry.collect()})


def test_compaction_indexes_a_stopped_merge(spark, filled, monkeypatch):
    path, telemetry = filled
    with monkeypatch.context() as m:
        m.setattr(store, "_write_index", _stop)
        with pytest.raises(Stopped):
            store.merge_events(spark, path, telemetry, "b3")
    store.compact_store(spark, path)
    store.merge_events(spark, path, telemetry, "b4")
    assert len(_ids(spark, path)) == len({r["EventID"] for r in telemetry.collect()})


def test_large_days_keep_several_files(spark, filled):
    path, _ = filled
    rows = _ids(spark, path)
    store.compact_store(spark, path, target_bytes=4_000)
    after = _files(spark, path)
    assert _ids(spark, path) == rows and max(after.values()) > 1
    store.compact_store(spark, path, target_bytes=4_000)
    assert _files(spark, path) == after


def test_encrypted_store_stays_encrypted(spark, small_dir):
    key_store = table_path(small_dir, "key_grants")
    key_id, token = keys.pick_grant(spark.read.parquet(key_store))
    secret = {"service": crypto.KeyService(key_store, token), "key_id": key_id}
    telemetry = load(spark, small_dir, "telemetry").where("timastamp < '2026-03-03'").distinct()
    path = f"{new_work_path(spark, 'store')}/events"
    store.init_store(telemetry.where("EventID % 2 = 0"), path, **secret)
    store.merge_events(spark, path, telemetry, "b1", **secret)
    rows = _ids(spark, path, secret["service"])
    store.compact_store(spark, path, **secret)
    assert _ids(spark, path, secret["service"]) == rows
    assert {r["footer"] for r in crypto.file_footers(spark, path).collect()} == {"encrypted"}


def test_days_of_the_compaction_job(spark, small_dir):
    found = {r["day"]: r for r in queries.telemetry_store_compaction(spark, small_dir, n_batches=2).collect()}
    merged = queries.telemetry_merge(spark, small_dir).groupBy(F.to_date("timastamp").alias("day")).count().collect()
    assert {d: r["n_events"] for d, r in found.items()} == {r["day"]: r["count"] for r in merged}
    assert all(r["files_after"] == 1 <= r["files_before"] for r in found.values())


@pytest.fixture
def rotating(spark, small_dir):
    """Two stored tables, and the services of their key and of the next one."""
    key_store, as_of = table_path(small_dir, "key_grants"), dt.datetime(2026, 6, 1)
    (old_id, old_token), (new_id, new_token) = keys.active_keys(spark.read.parquet(key_store), as_of)[:2]
    old, new = crypto.KeyService(key_store, old_token, as_of), crypto.KeyService(key_store, new_token, as_of)
    folder, paths = new_work_path(spark, "rotating"), {}
    for name in ("people", "vehicles"):
        paths[name] = f"{folder}/{name}"
        rotation.store_table(load(spark, small_dir, name), paths[name], old, old_id)
    return paths, old, new, new_id


def _same_rows(spark, small_dir, path, name, service) -> bool:
    stored, source = rotation.read_stored(spark, path, service), load(spark, small_dir, name)
    return stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()


def test_rotation_replaces_the_key_and_keeps_the_rows(spark, small_dir, rotating):
    paths, old, new, new_id = rotating
    assert rotation.rotate_key(spark, list(paths.values()), old, new, new_id) == []
    for name, path in paths.items():
        assert _same_rows(spark, small_dir, path, name, new)
        assert not rotation.can_read(spark, path, old)
        assert len([n for n in file_names(spark, path) if n.startswith("generation-")]) == 1
    current = {p: rotation.current_files(spark, p) for p in paths.values()}
    rotation.rotate_key(spark, list(paths.values()), old, new, new_id)
    assert {p: rotation.current_files(spark, p) for p in paths.values()} == current


def test_stopped_rotation_leaves_every_table_readable(spark, small_dir, rotating, monkeypatch):
    paths, old, new, new_id = rotating
    with monkeypatch.context() as m:
        m.setattr(rotation, "create_marker", _stop)
        with pytest.raises(Stopped):
            rotation.rotate_key(spark, list(paths.values()), old, new, new_id)
    assert all(_same_rows(spark, small_dir, path, name, old) for name, path in paths.items())
    rotation.rotate_key(spark, [paths["people"]], old, new, new_id)
    rotation.rotate_key(spark, list(paths.values()), old, new, new_id)
    assert all(_same_rows(spark, small_dir, path, name, new) for name, path in paths.items())


def test_folders_of_earlier_runs_are_left_to_their_owner(spark, rotating, monkeypatch):
    paths, old, new, new_id = rotating
    monkeypatch.setattr(session, "_made", set())
    before = {rotation.current_files(spark, p) for p in paths.values()}
    assert set(rotation.rotate_key(spark, list(paths.values()), old, new, new_id)) == before
    assert rotation.can_read(spark, paths["people"], new) and not rotation.can_read(spark, paths["people"], old)


def test_tokens_get_just_their_columns(spark, small_dir):
    key_store, as_of = table_path(small_dir, "key_grants"), dt.datetime(2026, 6, 1)
    (first, a), (second, b) = keys.active_keys(spark.read.parquet(key_store), as_of)[:2]
    path = new_work_path(spark, "columns")
    people = load(spark, small_dir, "people").select("PersonID", "FullName", "Photo").repartition(3)
    writer = crypto.KeyService(key_store, f"{a}\n{b}", as_of)
    crypto.write_column_keys(people, path, writer, {first: ["FullName"], second: ["Photo"]})

    def read(token: str):
        return crypto.read_granted_columns(spark, path, crypto.KeyService(key_store, token, as_of))

    held = {r["token"] for r in spark.read.parquet(key_store).where(keys.active_at(as_of)).where(F.col("key_id").isin(first, second)).collect()}
    stranger = next(t for t in [*keys.tokens(spark.read.parquet(key_store)), "nobody"] if t not in {h.strip() for h in held})
    assert read(stranger).columns == ["PersonID"] and read(stranger).count() == people.count()
    assert "FullName" in read(a).columns and "Photo" in read(b).columns
    assert sorted(read(f"{a}\n{b}").collect(), key=str) == sorted(people.collect(), key=str)
    with pytest.raises(Exception, match="(?i)denied"):
        crypto.read_table(spark, path, crypto.KeyService(key_store, stranger, as_of)).select("Photo").collect()
    with pytest.raises(ValueError):
        crypto.write_column_keys(people, path, writer, {first: ["Photo"], second: ["Photo"]})
