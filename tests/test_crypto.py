"""Encrypted Parquet: round trips, bytes on disk, refusals and tampering."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import os
import tempfile

import pytest

from telesure import schemas
from telesure.operators import keys
from telesure.plans import secure
from telesure.sources import crypto

# Made up for the test: a key store with one good key, one short key and one
# key without material.  The key material is random test data, not a real key.
KEY = base64.b64encode(bytes(range(16))).decode()
SHORT = base64.b64encode(bytes(range(15))).decode()
T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def key_store(spark):
    path = tempfile.mkdtemp(prefix="keys-") + "/grants"
    rows = [
        (1, 1, "tok-good", KEY, T0, None),
        (2, 1, " tok-spaced\n", KEY, T0, None),
        (3, 1, "tok-revoked", KEY, T0, dt.datetime(2025, 6, 1)),
        (4, 2, "tok-good", SHORT, T0, None),
        (5, 3, "tok-good", None, T0, None),
    ]
    spark.createDataFrame(
        rows,
        "grant_id long, key_id long, token string, key_b64 string, granted_at timestamp_ntz, revoked_at timestamp_ntz",
    ).coalesce(1).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def people(spark):
    # Made-up people rows, including blanks, an empty string and nulls.
    rows = [
        (1, "Secret Name", "Sec", "F", "1990-01-01", "555-0100", None, "secret@mail.test", "UEhPVE8="),
        (1, "Secret Name Two", None, "", "unknown", None, None, " secret2@mail.test ", None),
        (2, "  Padded  ", "", "X", "01/02/1980", "555-0101", "", "x@y.test", None),
    ]
    return spark.createDataFrame(rows, schemas.PEOPLE)


def _bytes(path):
    return b"".join(open(f, "rb").read() for f in glob.glob(os.path.join(path, "part-*")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_table_round_trip_hides_values(spark, key_store, people):
    svc = crypto.KeyService(key_store, "tok-good")
    out = tempfile.mkdtemp(prefix="enc-") + "/people"
    crypto.write_encrypted(people, out, svc, 1, codec="none")
    assert _rows(crypto.read_table(spark, out, svc)) == _rows(people)
    data = _bytes(out)
    for f in glob.glob(os.path.join(out, "part-*")):
        assert open(f, "rb").read()[-4:] == b"PARE"
    for secret in (b"Secret Name", b"secret@mail.test", b"FullName", b"Padded"):
        assert secret not in data
    spaced = crypto.KeyService(key_store, "tok-spaced")
    assert crypto.read_table(spark, out, spaced).count() == 3


def test_column_subset(spark, key_store, people):
    svc = crypto.KeyService(key_store, "tok-good")
    out = tempfile.mkdtemp(prefix="enc-") + "/people_cols"
    crypto.write_encrypted(people, out, svc, 1, columns=["FullName", "EmailAddress"], codec="none")
    assert _rows(crypto.read_table(spark, out, svc)) == _rows(people)
    data = _bytes(out)
    assert b"Secret Name" not in data and b"secret@mail.test" not in data
    with pytest.raises(Exception):
        crypto.read_table(spark, out, None).count()


def test_refusals(spark, key_store, people):
    svc = crypto.KeyService(key_store, "tok-good")
    out = tempfile.mkdtemp(prefix="enc-") + "/people"
    crypto.write_encrypted(people, out, svc, 1)
    for bad in ("tok-unknown", "tok-revoked"):
        with pytest.raises(Exception):
            crypto.read_table(spark, out, crypto.KeyService(key_store, bad)).count()
    assert crypto.read_table(spark, out, svc).count() == 3
    with pytest.raises(Exception):
        crypto.read_table(spark, out, crypto.KeyService(key_store, "tok-unknown")).count()
    with pytest.raises(Exception):
        crypto.read_table(spark, out, None).count()
    with pytest.raises(ValueError):
        crypto.read_table(spark, out, crypto.KeyService(key_store, None))
    for key_id in (2, 3, 99):
        with pytest.raises(Exception):
            crypto.write_encrypted(people, out + f"-k{key_id}", svc, key_id)
    with pytest.raises(ValueError):
        crypto.write_encrypted(people, out + "-nokey", svc, None)
    assert not os.path.exists(out + "-nokey")
    with pytest.raises(ValueError):
        crypto.write_encrypted(people, out + "-notoken", crypto.KeyService(key_store, None), 1)
    with pytest.raises(ValueError):
        crypto.write_encrypted(people, out + "-case", svc, 1, columns=["fullname"])


def _flip_a_data_byte(path):
    f = sorted(glob.glob(os.path.join(path, "part-*")))[0]
    data = bytearray(open(f, "rb").read())
    data[40] ^= 0x01
    open(f, "wb").write(bytes(data))


def test_tampering_detected_by_gcm_not_ctr(spark, key_store):
    svc = crypto.KeyService(key_store, "tok-good")
    df = spark.range(0, 2000).selectExpr("id", "cast(id * 7 as string) as v").coalesce(1)
    gcm = tempfile.mkdtemp(prefix="enc-") + "/gcm"
    ctr = tempfile.mkdtemp(prefix="enc-") + "/ctr"
    crypto.write_encrypted(df, gcm, svc, 1, codec="none")
    crypto.write_encrypted(df, ctr, svc, 1, codec="none", algorithm="AES_GCM_CTR_V1")
    _flip_a_data_byte(gcm)
    _flip_a_data_byte(ctr)
    with pytest.raises(Exception):
        crypto.read_table(spark, gcm, svc).collect()
    assert crypto.read_table(spark, ctr, svc).count() == 2000


def test_plain_files_read_with_credentials(spark, key_store, people):
    out = tempfile.mkdtemp(prefix="plain-") + "/people"
    people.write.parquet(out)
    svc = crypto.KeyService(key_store, "tok-good")
    assert _rows(crypto.read_table(spark, out, svc)) == _rows(people)


def test_audit_files(spark, key_store, people):
    svc = crypto.KeyService(key_store, "tok-good")
    folder = tempfile.mkdtemp(prefix="audit-") + "/t"
    people.coalesce(1).write.parquet(folder)
    crypto.write_encrypted(people.coalesce(1), folder, svc, 1, mode="append")
    with open(os.path.join(folder, "junk.bin"), "w") as fh:
        fh.write("made up for the test: not a parquet file")
    with_token = {r["file_name"]: r for r in crypto.audit_files(spark, folder, svc).collect()}
    kinds = sorted(r["footer"] for r in with_token.values())
    assert kinds == ["encrypted", "invalid", "plain"]
    assert sum(r["n_rows"] or 0 for r in with_token.values()) == 6
    assert with_token["junk.bin"]["n_rows"] is None
    without = {r["footer"]: r["n_rows"] for r in crypto.audit_files(spark, folder, None).collect()}
    assert without == {"plain": 3, "encrypted": None, "invalid": None}


def test_access_report_agrees_with_read_attempts(spark, small_dir):
    from telesure.plans import queries

    rows = queries.check_access(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r["readable"] == (r["reason"] == "ok"), r
    reasons = {r["reason"] for r in rows}
    assert {"ok", "no_token", "not_granted"} <= reasons


def test_audit_counts_an_empty_plain_file(spark):
    folder = tempfile.mkdtemp(prefix="audit-") + "/t"
    spark.range(0, 5).coalesce(1).write.parquet(folder)
    spark.range(0, 0).coalesce(1).write.mode("append").parquet(folder)
    rows = sorted(r["n_rows"] for r in crypto.audit_files(spark, folder).collect())
    assert rows == [0, 5]


def test_encrypted_columns_show_under_a_plain_footer(spark, key_store):
    folder = tempfile.mkdtemp(prefix="footers-")
    key_id, token = keys.pick_grant(spark.read.parquet(key_store))
    svc = crypto.KeyService(key_store, token)
    crypto.ensure_key_client(spark)
    options = crypto.encryption_options(svc, key_id, columns=["b"], plaintext_footer=True)
    rows = spark.range(5).selectExpr("id", "id * 2 as b")
    rows.write.options(**options).parquet(f"{folder}/columns")
    rows.write.parquet(f"{folder}/plain")
    paths = {name: f"{folder}/{name}" for name in ("columns", "plain")}
    got = {r["table_name"]: (r["n_rows"], r["encrypted"]) for r in secure.mixed_table_summary(spark, paths, svc).collect()}
    assert got == {"columns": (5, True), "plain": (5, False)}
