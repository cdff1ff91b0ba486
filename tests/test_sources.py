"""File sources on small inputs that each test writes, odd lines included."""

from __future__ import annotations

import bz2
import gzip
import zipfile

import pytest

from reportforge.sources import archives, delimited, manifest, sinks, text


def write_lines(path, lines, newline="\n"):
    path.write_bytes(newline.join(lines).encode("utf-8") + newline.encode("utf-8"))
    return str(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_business_records_keep_only_three_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "b.txt",
        [
            "b1^12 Main St^Food",
            "b2^^",  # empty fields are kept
            "b3^1 Elm St",  # two fields
            "b4^a^b^c",  # four fields
            "b1^12 Main St^Food",  # repeated record
        ],
    )
    got = rows(delimited.scan_business_records(spark, path))
    assert got == sorted(
        [("b1", "12 Main St", "Food"), ("b1", "12 Main St", "Food"), ("b2", "", "")], key=repr
    )


def test_business_record_split_by_line_break(spark, tmp_path):
    # an address with a CRLF break cuts the record into two lines of 2 fields each
    path = tmp_path / "b.txt"
    path.write_bytes(b"b1^12 Main St\r\nPalo Alto^Food\nb2^x^y\r")
    assert rows(delimited.scan_business_records(spark, str(path))) == [("b2", "x", "y")]


def test_review_records_need_numeric_stars(spark, tmp_path):
    path = write_lines(
        tmp_path / "r.txt",
        ["r1^u1^b1^4.0", "r2^u1^b2^", "r3^u2^b1^five", "r4^u2^b1^3.5^x", "r5^u3^b3^2"],
    )
    got = rows(delimited.scan_review_records(spark, path))
    assert got == [("r1", "u1", "b1", 4.0), ("r5", "u3", "b3", 2.0)]


def test_rec_log_optional_timestamp(spark, tmp_path):
    path = write_lines(
        tmp_path / "log.tsv",
        ["1\t10\t1\t1600000000", "1\t10\t1\t1600000000", "2\t11\t-1", "", "x\t1\t1\t0", "7\t8", "3\t12\t1\tlate"],
    )
    got = rows(delimited.scan_rec_log(spark, path))
    assert got == sorted(
        [(1, 10, 1.0, 1600000000), (1, 10, 1.0, 1600000000), (2, 11, -1.0, None), (3, 12, 1.0, None)],
        key=repr,
    )


def test_trip_csv_exact_arity(spark, tmp_path):
    good = ",".join(str(i) for i in range(11))
    header = "Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #,Subscriber Type,Zip Code"
    empty_zip = ",".join(["5"] + ["x"] * 9 + [""])
    path = write_lines(tmp_path / "t.csv", [header, good, "1,2,3", good + ",extra", empty_zip])
    got = rows(delimited.scan_trip_csv(spark, path))
    assert len(got) == 3
    assert tuple(str(i) for i in range(11)) in got
    assert tuple(["5"] + ["x"] * 9 + [""]) in got
    assert tuple(header.split(",")) in got


def test_edge_list_skips_comments(spark, tmp_path):
    path = write_lines(
        tmp_path / "edges.txt",
        ["# Directed graph", "# FromNodeId\tToNodeId", "1\t2", "1\t2", "3\t3", "4#\t5", "x\t1", "6", "9\t10\tlabel"],
    )
    assert rows(delimited.scan_edges(spark, path)) == [(1, 2), (1, 2), (3, 3), (9, 10)]


def test_text_folder_keeps_file_names_and_empty_lines(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    write_lines(folder / "a.txt", ["alpha beta", "", "gamma"])
    (folder / "b.txt").write_bytes(b"one\r\ntwo\rthree\n")
    got = rows(text.scan_text(spark, str(folder)))
    assert got == sorted(
        [("a.txt", "alpha beta"), ("a.txt", ""), ("a.txt", "gamma"), ("b.txt", "one"), ("b.txt", "two"), ("b.txt", "three")],
        key=repr,
    )


def test_compressed_corpus_by_suffix(spark, tmp_path):
    folder = tmp_path / "packed"
    folder.mkdir()
    (folder / "s1.txt.gz").write_bytes(gzip.compress(b"g1\ng2\n"))
    (folder / "s2.txt.bz2").write_bytes(bz2.compress(b"b1\nb2\n"))
    write_lines(folder / "notes.lz", ["plain"])
    before = sorted(p.name for p in folder.iterdir())
    got = rows(text.ingest_compressed(spark, str(folder)))
    assert got == sorted(
        [("s1.txt", "g1"), ("s1.txt", "g2"), ("s2.txt", "b1"), ("s2.txt", "b2"), ("notes.lz", "plain")], key=repr
    )
    assert sorted(p.name for p in folder.iterdir()) == before


def test_zip_first_entry_only_and_damaged_archive(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    for name, body in (("a.txt", "x1\nx2\n"), ("b.txt", "y1\r\ny2")):
        with zipfile.ZipFile(folder / f"{name}.zip", "w") as zf:
            zf.writestr(name, body)
            zf.writestr("extra.txt", "unused\n")
    # an entry name that looks like a path is only data
    with zipfile.ZipFile(folder / "c.zip", "w") as zf:
        zf.writestr("../escape.txt", "z1\n")
    good = (folder / "a.txt.zip").read_bytes()
    (folder / "damaged.zip").write_bytes(good[: len(good) // 2])

    entries = archives.stored_zip_entries(spark, str(folder))
    got = rows(archives.entry_lines(entries))
    assert got == sorted(
        [
            ("a.txt.zip", "a.txt", "x1"),
            ("a.txt.zip", "a.txt", "x2"),
            ("b.txt.zip", "b.txt", "y1"),
            ("b.txt.zip", "b.txt", "y2"),
            ("c.zip", "../escape.txt", "z1"),
        ],
        key=repr,
    )
    bad = archives.damaged_archives(entries).collect()
    assert [r["archive"] for r in bad] == ["damaged.zip"]
    assert not (tmp_path / "escape.txt").exists()


def test_manifest_fetches_and_records_errors(spark, tmp_path):
    folder = tmp_path / "site"
    folder.mkdir()
    write_lines(folder / "one.txt", ["a", "b", "c"])
    write_lines(folder / "two.txt", ["d"])
    urls = [f"file://{folder}/one.txt", f"file://{folder}/two.txt", f"file://{folder}/missing.txt"]
    listing = write_lines(tmp_path / "urls.txt", urls + [""])
    found = manifest.ingest_manifest(manifest.read_url_list(spark, listing), str(tmp_path / "out"))
    summary = {r["file_name"]: r for r in found.collect()}
    assert summary["one.txt"]["n_lines"] == 3 and summary["one.txt"]["error"] is None
    assert summary["two.txt"]["n_bytes"] == 2
    assert summary["missing.txt"]["n_bytes"] is None
    assert summary["missing.txt"]["error"]


def test_tsv_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, None), ("b", None, 2.5)], "k string, n int, x double")
    dest = str(tmp_path / "tsv")
    sinks.sink_tsv(df, dest, null_text="\\N")
    back = sorted(spark.read.text(dest).collect())
    assert [r["value"] for r in back] == ["a\t1\t\\N", "b\t\\N\t2.5"]


def test_every_kind_of_damage_is_recorded(spark, tmp_path):
    for name in ("good", "encrypted", "corrupt", "method"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("a.txt", "one\ntwo\n" * 50)
    local, central = b"PK\x03\x04", b"PK\x01\x02"

    def patch(name, local_at, central_at, value):
        # Change a header field in both places where an archive keeps it.
        raw = bytearray((tmp_path / f"{name}.zip").read_bytes())
        raw[raw.index(local) + local_at] = value
        raw[raw.index(central) + central_at] = value
        (tmp_path / f"{name}.zip").write_bytes(raw)

    patch("encrypted", 6, 8, 1)
    patch("method", 8, 10, 97)
    raw = bytearray((tmp_path / "corrupt.zip").read_bytes())
    raw[35:40] = b"\xff" * 5
    (tmp_path / "corrupt.zip").write_bytes(raw)
    entries = archives.stored_zip_entries(spark, str(tmp_path))
    assert archives.entry_lines(entries).count() == 100
    assert {r.archive for r in archives.damaged_archives(entries).collect()} == {"encrypted.zip", "corrupt.zip", "method.zip"}


def test_archives_are_read_in_pieces(tmp_path):
    import pandas as pd

    texts = ["é😀" * 40, "", "a\rb", "last"]
    with zipfile.ZipFile(tmp_path / "a b.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.txt", "\r\n".join(texts))
    read = archives.first_entry_reader(lines_per_batch=2, piece_bytes=3)
    batches = list(read(iter([pd.DataFrame({"path": [f"file:{tmp_path}/a b.zip"]})])))
    assert [len(b) for b in batches] == [2, 2, 1]
    assert [line for b in batches for line in b["line"]] == [texts[0], "", "a", "b", "last"]


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("streamed", [False, True])
def test_downloads_are_unpacked_in_pieces(tmp_path, method, streamed):
    import io

    import pandas as pd

    body = b"one\r\ntwo\rthree\n" * 100 + b"end"
    packed = io.BytesIO()

    class Unsearchable(io.RawIOBase):
        # Makes the writer put the checksum behind the data.
        def writable(self):
            return True

        def write(self, data):
            return packed.write(data)

    with zipfile.ZipFile(Unsearchable() if streamed else packed, "w", method) as z:
        z.writestr("../name.txt", body)
        z.writestr("other", "unused")
    good = packed.getvalue()
    damaged = good.replace(b"two", b"tow", 1) if method == zipfile.ZIP_STORED else good[:60]
    for name, data in (("a.zip", good), ("bad.zip", damaged), ("b.txt.bz2", bz2.compress(body[:50]) + bz2.compress(body[50:]))):
        (tmp_path / name).write_bytes(data)
    fetch = manifest.url_fetcher(3, unpack=True, piece_bytes=7)
    got = {}
    for name in ("a.zip", "bad.zip", "b.txt.bz2"):
        found = pd.concat(fetch(iter([pd.DataFrame({"url": [f"file://{tmp_path}/{name}"]})])), ignore_index=True)
        got[name] = (b"".join(found["content"].dropna()), found.iloc[-1])
    if method == zipfile.ZIP_STORED and streamed:
        assert "unknown method" in got["a.zip"][1]["error"]
    else:
        assert got["a.zip"][0] == body and got["a.zip"][1]["stored_name"] == "../name.txt"
    assert got["b.txt.bz2"][0] == body and got["b.txt.bz2"][1]["n_lines"] == 301
    assert got["bad.zip"][1]["error"] and not got["bad.zip"][1]["stored_name"]


def test_second_run_fetches_only_what_failed(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first")
    urls = spark.createDataFrame([(f"file://{tmp_path}/{name}.txt",) for name in ("a", "a", "b")] + [(None,)], "url string")
    dest = str(tmp_path / "table")
    first = {r["file_name"]: r for r in manifest.ingest_manifest(urls, dest).collect()}
    assert first["a.txt"]["error"] is None and first["b.txt"]["error"]
    (tmp_path / "a.txt").write_text("changed")
    (tmp_path / "b.txt").write_text("second")
    again = {r["file_name"]: r for r in manifest.ingest_manifest(urls, dest).collect()}
    assert {name: (r["error"], r["attempt"]) for name, r in again.items()} == {"a.txt": (None, 0), "b.txt": (None, 1)}
    assert {r["stored_name"]: bytes(r["content"]) for r in manifest.stored_pieces(spark, dest).collect()} == {"a.txt": b"first", "b.txt": b"second"}
