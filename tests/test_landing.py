"""Tests for file ingestion. URLs, tokens and responses are fake, and no network is used."""

import hashlib
import io
import threading
from functools import partial
from urllib.error import HTTPError

import pytest

from stationlake.plans.full_refresh import land_catalog_supplements
from stationlake.plans.zones import Zones
from stationlake.sources import transfer
from stationlake.sources.landing import (
    commit_downloads,
    build_manifest,
    download_changed,
    fetch_files,
    fetch_missing_files,
)
from tests.support import (
    SPARK_FAILURES,
    feed_timestamp,
    make_df,
    collect_sorted_rows,
    write_files,
)


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read_folder_contents(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_manifest_has_one_encoded_url_per_id(spark):
    ids = make_df(spark, "id string", [("007",), ("007",), (None,), ("a b+/?",)])
    assert collect_sorted_rows(
        build_manifest(ids, "https://host.example/m/{id}.csv.gz?key=a/b")
    ) == [
        ("007", "https://host.example/m/007.csv.gz?key=a/b", "007.csv.gz"),
        (
            "a b+/?",
            "https://host.example/m/a%20b%2B%2F%3F.csv.gz?key=a/b",
            "a b+/?.csv.gz",
        ),
    ]
    with pytest.raises(ValueError, match="must contain"):
        build_manifest(ids, "https://host.example/{id}/all.csv.gz")


def test_fetch_overwrites_existing_files_only_on_success(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "site/new.gz": b"1",
            "site/a b+.gz": b"",
            "raw/a b+.gz": b"old",
            "raw/kept.gz": b"kept",
        },
    )
    ids = make_df(spark, "id string", [("new",), ("a b+",), ("kept",), ("nowhere",)])
    report = fetch_files(
        build_manifest(ids, f"file://{tmp_path}/site/{{id}}.gz"), f"{tmp_path}/raw"
    )
    assert collect_sorted_rows(
        report, "id", "status", "had_copy", "n_bytes", "sha256"
    ) == [
        ("a b+", "fetched", True, 0, sha256_hex(b"")),
        ("kept", "failed", True, 4, sha256_hex(b"kept")),
        ("new", "fetched", False, 1, sha256_hex(b"1")),
        ("nowhere", "failed", False, None, None),
    ]
    assert read_folder_contents(tmp_path / "raw") == {
        "a b+.gz": b"",
        "kept.gz": b"kept",
        "new.gz": b"1",
    }


def test_fetch_prevents_path_traversal_in_file_names(spark, tmp_path):
    fetch_files(
        make_df(spark, "file_name string, content binary", [("../outside.gz", b"x")]),
        f"{tmp_path}/raw",
    )
    assert [path.parent.name for path in tmp_path.rglob("*.gz")] == ["raw"]


def test_landing_supplements_is_idempotent(spark, tmp_path):
    zones = Zones.below(str(tmp_path))
    write_files(
        tmp_path,
        {"raw/raw_station_data/a.json": b"", "raw/raw_station_data/b.json.part": b"["},
    )
    documents = make_df(
        spark,
        "catalog_documents",
        [("a.json", feed_timestamp(0), "[]"), ("b.json", feed_timestamp(0), "é")],
    )
    assert collect_sorted_rows(land_catalog_supplements(documents, zones)) == [
        ("a.json", "raw_station_data/a.json", "skipped", 0, sha256_hex(b"")),
        ("b.json", "raw_station_data/b.json", "landed", 2, sha256_hex("é".encode())),
    ]
    assert (
        collect_sorted_rows(land_catalog_supplements(documents, zones), "status")
        == [("skipped",)] * 2
    )
    assert read_folder_contents(tmp_path / "raw/raw_station_data") == {
        "a.json": b"",
        "b.json": "é".encode(),
        "b.json.part": b"[",
    }


def test_only_changed_files_are_downloaded(spark, tmp_path):
    write_files(tmp_path / "site", {"changed": b"2", "new": b"", "same": b"1"})
    write_files(tmp_path / "raw", {"changed": b"1", "same": b"1", "vouched for": b"1"})
    checksums = {
        "changed": sha256_hex(b"2"),
        "new": None,
        "same": None,
        "vouched for": sha256_hex(b"1"),
        "lost": None,
    }
    listing = [
        (name, f"{tmp_path}/site/{name}", checksum)
        for name, checksum in checksums.items()
    ]
    changed = download_changed(
        make_df(spark, "file_name string, url string, sha256 string", listing),
        f"{tmp_path}/raw",
    )
    assert collect_sorted_rows(changed, "file_name", "error") == [
        ("changed", None),
        ("lost", "FileNotFoundError"),
        ("new", None),
    ]
    assert read_folder_contents(tmp_path / "raw") == {
        "changed": b"1",
        "same": b"1",
        "vouched for": b"1",
    }
    for _ in range(2):
        commit_downloads(changed, f"{tmp_path}/raw")
    assert read_folder_contents(tmp_path / "raw") == {
        "changed": b"2",
        "new": b"",
        "same": b"1",
        "vouched for": b"1",
    }
    assert not any(path.is_file() for path in (tmp_path / "raw/_pending").rglob("*"))


def test_unsafe_ids_are_rejected_without_failing_the_run(spark, tmp_path):
    write_files(tmp_path, {"site/A.gz": b"1", "x.gz": b"outside"})
    unsafe_ids = ["L" * 257, "./A", "../x", "nul\0"]
    ids = make_df(spark, "id string", [(name,) for name in ["A", *unsafe_ids]])
    report = fetch_files(
        build_manifest(ids, f"file://{tmp_path}/site/{{id}}.gz"), f"{tmp_path}/raw"
    )
    expected = [
        ("A", "fetched", False, None),
        *((name, "failed", False, "UnusableName") for name in unsafe_ids),
    ]
    assert collect_sorted_rows(report, "id", "status", "had_copy", "error") == sorted(
        expected
    )
    assert read_folder_contents(tmp_path / "raw") == {"A.gz": b"1"}


def test_unwritable_destination_fails_the_run(spark, tmp_path):
    write_files(tmp_path, {"raw": b"a file where the folder should be"})
    with pytest.raises(SPARK_FAILURES):
        fetch_files(
            make_df(spark, "file_name string, content binary", [("A.gz", b"1")]),
            f"{tmp_path}/raw",
        )


class FakeResponse(io.BytesIO):
    """Fake HTTP response whose body is ``length`` bytes shorter than its declared Content-Length."""

    def __init__(self, body: bytes, length: int = 0):
        super().__init__(body)
        self.length = length


@pytest.fixture
def responses(monkeypatch):
    """Patch ``urlopen`` and return its queue of results, each a response or an HTTP error code."""
    queue = []

    def fake_urlopen(url, timeout):
        if isinstance(response := queue.pop(0), int):
            raise HTTPError(url, response, "refused", None, None)
        return response

    monkeypatch.setattr(transfer.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "RETRY_PAUSES_SECONDS", (0, 0))
    return queue


def test_download_retries_from_scratch_after_transient_errors(responses, tmp_path):
    responses += [503, FakeResponse(b"ha", length=2), FakeResponse(b"half")]
    transfer.download(
        "https://host.example/a.gz", partial(transfer.store, f"{tmp_path}/a.gz")
    )
    assert read_folder_contents(tmp_path) == {"a.gz": b"half"}


def test_http_error_writes_nothing_and_does_not_leak_url(responses, tmp_path):
    responses += [404]
    with pytest.raises(transfer.DownloadError, match="^HTTP 404$"):
        transfer.download(
            "https://host.example/a.gz?token=made-up",
            partial(transfer.store, f"{tmp_path}/a.gz"),
        )
    assert read_folder_contents(tmp_path) == {}


def test_tasks_use_separate_staging_folders_and_clean_them_up(
    spark, tmp_path, monkeypatch
):
    def fake_download(url, consume):
        staging_paths = []

        def generate_chunks():
            staging_paths.extend(tmp_path.glob("raw/.*.draft"))
            yield b"1"

        return consume(generate_chunks()) | {
            "error": str(any(path.is_file() for path in staging_paths))
        }

    monkeypatch.setattr("stationlake.sources.landing.download", fake_download)
    ids = spark.range(50).selectExpr("string(id) as id")
    report = fetch_files(
        build_manifest(ids, "https://host.example/{id}.gz"), f"{tmp_path}/raw"
    )
    assert set(collect_sorted_rows(report, "status", "error")) == {("fetched", "False")}
    assert {path.name for path in (tmp_path / "raw").iterdir()} == {
        f"{i}.gz" for i in range(50)
    }


@pytest.mark.parametrize(
    "site, is_remote",
    [
        ("file:/site", False),
        ("/site", False),
        ("https://provider.example", True),
        ("s3a://x", True),
    ],
)
def test_only_remote_files_are_fetched_in_thread_pool(
    spark, tmp_path, monkeypatch, site, is_remote
):
    def fake_download(url, write):
        return {"error": threading.current_thread().name}

    monkeypatch.setattr("stationlake.sources.landing.download", fake_download)
    manifest = make_df(
        spark,
        "file_name string, url string",
        [(f"{n}.gz", f"{site}/{n}.gz") for n in range(20)],
    )
    thread_names = collect_sorted_rows(fetch_files(manifest, str(tmp_path)), "error")
    assert [name.startswith("ThreadPoolExecutor") for (name,) in thread_names] == [
        is_remote
    ] * 20


def test_null_url_and_empty_or_missing_files_do_not_block_other_downloads(
    spark, tmp_path
):
    write_files(tmp_path, {"site/empty": b"", "site/new": b"new", "raw/kept": b"kept"})
    listing = [
        ("kept", None),
        *(
            (name, f"{tmp_path}/site/{name}")
            for name in ("empty", "lost", "new", "new")
        ),
    ]
    report = fetch_missing_files(
        make_df(spark, "file_name string, url string", listing), f"{tmp_path}/raw"
    )
    assert collect_sorted_rows(report, "file_name", "status", "n_bytes") == [
        ("empty", "landed", 0),
        ("kept", "skipped", 4),
        ("lost", "failed", None),
        *[("new", "landed", 3)] * 2,
    ]
