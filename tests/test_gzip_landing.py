import gzip
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.jobs.loading import load_landing_folder
from tidemark.operators.loader import LoadInterrupted, load_files
from tidemark.sources.landing import landing_from_files, landing_from_tables, text_lines, unpacked
from tidemark.sources.store import EventStore


def event(n):
    """A made-up archive line."""
    return b'{"id":"%d","type":"PushEvent","payload":{"text":"%s"}}' % (n, b"x" * (n % 50))


def put(folder, name, data, at):
    """Put a copy of a file in place that arrived at the given second."""
    path = os.path.join(folder, name)
    with open(path + ".part", "wb") as out:
        out.write(data)
    os.utime(path + ".part", (at, at))
    os.replace(path + ".part", path)


def new_folder():
    return tempfile.mkdtemp(prefix="tidemark-landing-")


SOUND = gzip.compress(b"\n".join(map(event, range(40))) + b"\n")
# Made-up files with all kinds of damage, and what a load makes of them: accepted and rejected lines, or a failure.
FILES = {
    "2024-01-12-0.json.gz": (SOUND, (40, 0)),
    "2024-01-12-1.json.gz": (SOUND[: len(SOUND) // 2], None),
    "2024-01-12-2.json.gz": (SOUND[:-6] + b"\0\0" + SOUND[-4:], None),
    "2024-01-12-3.json.gz": (b"<html>not found</html>", None),
    "2024-01-12-4.json.gz": (b"", (0, 0)),
    "2024-01-12-5.json.gz": (gzip.compress(b""), (0, 0)),
    "2024-01-12-6.json.gz": (gzip.compress(event(50)) + gzip.compress(b"\r\n" + event(51) + b"\rbad\n\n") + b"\0" * 9, (2, 1)),
    "2024-01-12-7.json.gz": (gzip.compress(event(60) + b"\n\xff"), None),
    "2024-01-12-8.json.gz": (SOUND + b"more", None),
    "2024-01-12-9.json.gz.tmp": (SOUND, "ignored"),
}


def test_each_file_loads_or_fails_alone(spark):
    folder = new_folder()
    for name, (data, _) in FILES.items():
        put(folder, name, data, 1_700_000_000)
    store = EventStore(spark, tempfile.mkdtemp())
    got = {r.file_name: (r.accepted, r.rejected) if r.succeeded else None for r in load_landing_folder(store, folder).collect()}
    assert got == {name: want for name, (_, want) in FILES.items() if want != "ignored"}
    assert {r.id for r in store.raw().collect()} == {str(n) for n in [*range(40), 50, 51]}
    errors = {r.filename: r.error_message for r in store.manifest().where("status = 'failed'").collect()}
    assert "ends before" in errors["2024-01-12-1.json.gz"] and "UTF-8" in errors["2024-01-12-7.json.gz"]
    again = load_landing_folder(store, folder).collect()
    assert not any(r.succeeded for r in again) and len(again) == len(errors)


def test_pieces_may_end_anywhere():
    text = b"a\r\nb\n\nlonger line\r\r\nlast"
    for size in range(1, 9):
        pieces = [text[i:i + size] for i in range(0, len(text), size)]
        assert [line for part in text_lines(iter(pieces)) for line in part] == text.splitlines()
    path = os.path.join(new_folder(), "large.gz")
    with open(path, "wb") as out:
        out.write(gzip.compress(b"z" * 30_000_000) + SOUND)
    assert sum(map(len, unpacked(path))) == 30_000_000 + len(gzip.decompress(SOUND))


def test_gzip_folder_loads_like_the_lines_table(spark, data_root):
    folder, target = os.path.join(data_root, "sf0.001"), new_folder()
    rows = duckdb.sql(f"SELECT file_name, line FROM '{folder}/archive_lines.parquet' WHERE file_name LIKE '2024-01-08-1%' ORDER BY line_no").fetchall()
    names = sorted({name for name, _ in rows})
    for name in names:
        put(target, name, gzip.compress(b"\n".join(bytes(line) for n, line in rows if n == name)), 1_700_000_000)
    targets = spark.createDataFrame([(n,) for n in names], "file_name string")
    stores = [EventStore(spark, tempfile.mkdtemp()) for _ in range(2)]
    landings = [landing_from_files(spark, target), landing_from_tables(spark, folder)]
    results = [sorted(load_files(s, area, targets).collect()) for s, area in zip(stores, landings)]
    assert [r.succeeded for r in results[0]] == [r.succeeded for r in results[1]] and len(results[0]) == len(names)
    assert sorted(stores[0].raw().collect()) == sorted(stores[1].raw().collect())


def test_a_replay_quarantines_no_line_twice(spark):
    folder = new_folder()
    put(folder, "2024-01-12-0.json.gz", gzip.compress(event(1) + b"\nbad\nworse"), 1_700_000_000)
    store = EventStore(spark, tempfile.mkdtemp())
    store.bootstrap()
    targets = spark.createDataFrame([("2024-01-12-0.json.gz",)], "file_name string").withColumn("run_at", F.lit("2024-01-12 02:00").cast("timestamp_ntz"))
    with pytest.raises(LoadInterrupted):
        load_files(store, landing_from_files(spark, folder), targets, stop_after_rows=True)
    load_files(store, landing_from_files(spark, folder), targets.drop("run_at"))
    assert sorted((r.line_no, r.text, str(r.run_at)) for r in store.rejected().collect()) == [
        (1, "bad", "2024-01-12 02:00:00"), (2, "worse", "2024-01-12 02:00:00")]
