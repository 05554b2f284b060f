"""Text log files: loaded, landed by a stream, and turned into layer tables delivery by delivery."""

import os
from collections import Counter, defaultdict

import pytest

from logmill.operators.layers import cleansed_rows, curated_layer, raw_columns
from logmill.operators.rollups import across_device_counts, per_device_counts
from logmill.plans import refresh
from logmill.plans.refresh import LayerStore
from logmill.plans.text_logs import land_text_logs, load_text_logs
from logmill.schemas import LAYER_TABLES
from logmill.sources.logs import read_access_log, scan_lines
from tests import brute


@pytest.fixture(scope="module")
def files(spark, test_data_dir):
    """Text of each log file by name; made-up names show that blanks and signs in them survive."""
    texts = defaultdict(list)
    table = read_access_log(spark, os.path.join(test_data_dir, "odd", "access_log.parquet"))
    for r in sorted(table.collect(), key=lambda r: (r.file_name, r.line_no)):
        texts[r.file_name].append(r.line + "\n")
    texts = {name: "".join(lines) for name, lines in texts.items()}
    line = '10.0.0.9 - - [09/Mar/2024:10:00:0{} +0100] "GET /a HTTP/1.1" 200 5 "-" "ä" "-"'
    texts["edge+1 é%41/access-20240309.log"] = line.format(1) + "\n\n" + line.format(2) + "\r\n  \n" + line.format(2)
    return texts


def deliver(files, root, names):
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path + ".part", "w", encoding="utf-8", newline="") as out:
            out.write(files[name])
        os.replace(path + ".part", path)


def expected_rows(files):
    parsed = [(name, brute.parse(line)) for name, text in files.items() for line in text.split("\n")]
    return Counter((name, *brute.raw_values(f)) for name, f in parsed if f)


def test_load_text_logs(spark, files, out_dir):
    deliver(files, out_dir, files)
    assert Counter(map(tuple, load_text_logs(spark, out_dir).collect())) == expected_rows(files)
    assert load_text_logs(spark, "file://" + out_dir + "/").count() == sum(expected_rows(files).values())
    with pytest.raises(ValueError):
        load_text_logs(spark, os.path.relpath(out_dir))


def test_landing_goes_on_after_a_restart_in_any_order(spark, files, out_dir):
    root, raw, checkpoint = (os.path.join(out_dir, n) for n in ("logs", "raw", "checkpoint"))
    names = sorted(files, reverse=True)
    deliver(files, root, names[:5])
    land_text_logs(spark, root, raw, checkpoint, files_per_trigger=2)
    deliver(files, root, names[5:])
    for name in names[5:8]:
        os.utime(os.path.join(root, name), (1_600_000_000, 1_600_000_000))  # shipped late, with their old times
    land_text_logs(spark, root, raw, checkpoint)
    landed = land_text_logs(spark, root, raw, checkpoint)
    assert Counter(map(tuple, landed.collect())) == expected_rows(files)


def contents(store):
    return {name: Counter(map(tuple, store.table(name).drop("day").collect())) for name in LAYER_TABLES}


def rebuilt(spark, files):
    rows = [(name, line) for name, text in files.items() for line in text.split("\n")]
    raw = raw_columns(scan_lines(spark.createDataFrame(rows, "file_name string, line string")))
    curated = curated_layer(cleansed_rows(raw))
    per_device = per_device_counts(curated)
    tables = [raw, cleansed_rows(raw), curated, per_device, across_device_counts(per_device)]
    return {name: Counter(map(tuple, table.collect())) for name, table in zip(LAYER_TABLES, tables)}


def expected_changes(files):
    first, total = {}, Counter()
    for name in sorted(files, key=lambda n: n.rsplit("/", 1)[-1].encode()):
        for line in files[name].split("\n"):
            if brute.parse(line):
                first.setdefault(tuple(brute.clean(v) for v in brute.raw_values(brute.parse(line))), name.rsplit("/", 1)[-1])
    new = Counter((delivery, (brute.us_time(row[1]) or "").split(" ")[0] or None) for row, delivery in first.items())
    out = set()
    for (delivery, day), n in sorted(new.items(), key=lambda i: i[0][0]):
        total[day] += n
        out.add((delivery, day, n, total[day]))
    return out


def test_deliveries_one_by_one_equal_a_full_rebuild(spark, files, out_dir, monkeypatch):
    deliveries = defaultdict(list)
    for name in sorted(files):
        deliveries[name.rsplit("/", 1)[-1]].append(name)
    names = sorted(deliveries)
    late, rest = names[2], names[:2] + names[3:]
    root = os.path.join(out_dir, "logs")
    store = LayerStore(spark, os.path.join(out_dir, "layers"))
    for step in (rest[:1], rest[1:-1], [late], rest[-1:]):
        for delivery in step:
            deliver(files, root, deliveries[delivery])
        if step == [late]:  # the run stops half-way and is started again
            with monkeypatch.context() as broken:
                broken.setattr(refresh, "across_device_counts", None)
                with pytest.raises(TypeError):
                    store.refresh_from(root)
        assert store.refresh_from(root) == sorted(step)
    assert contents(store) == rebuilt(spark, files)
    assert set(map(tuple, store.changes().collect())) == expected_changes(files)
    before = contents(store)
    assert store.refresh_from(root) == [] and contents(store) == before

    at_once = LayerStore(spark, os.path.join(out_dir, "at-once"))
    assert at_once.refresh_from(root) == names
    assert contents(at_once) == before
    assert set(map(tuple, at_once.changes().collect())) == expected_changes(files)


def test_a_refresh_replaces_only_changed_days(spark, out_dir):
    # Made-up lines of three days; the second delivery repeats a line of the first day and adds one to the second.
    line = '10.0.0.{} - - [0{}/Mar/2024:10:00:00 +0100] "GET /a HTTP/1.1" 200 5 "-" "a" "-"\n'
    texts = {"s/a.log": line.format(1, 4) + line.format(1, 5) + line.format(1, 6), "s/b.log": line.format(1, 4) + line.format(2, 5),
             "s/empty.log": "\n"}
    root, tables = os.path.join(out_dir, "logs"), os.path.join(out_dir, "layers")
    store = LayerStore(spark, tables)
    deliver(texts, root, ["s/a.log"])
    store.refresh_from(root)
    days = os.path.join(tables, "cleansed_log_details")
    written = lambda: {d: sorted(os.listdir(os.path.join(days, d))) for d in os.listdir(days) if d.startswith("day=")}
    before = written()
    deliver(texts, root, ["s/b.log", "s/empty.log"])
    assert store.refresh_from(root) == ["b.log", "empty.log"]
    after = written()
    assert [d for d in sorted(after) if after[d] != before[d]] == ["day=2024-03-05"]
    assert store.table("cleansed_log_details").count() == 4 and store.table("raw_log_details").count() == 5
