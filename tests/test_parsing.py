import json

from tidemark.jobs import loading
from tidemark.operators.archive import classify_lines, scan_archive

# Lines made up for the test: each exercises one acceptance rule.
T = '"type":"PushEvent"'
B = '"actor":{"login":"ann"},"repo":{"name":"acme/api"},"created_at":"2024-01-08T00:10:00Z"'
EDGE_LINES = [
    ('{"id":"1",%s,%s}' % (T, B), None, "{}"),
    ("   ", "blank", None),
    ('{"id":', "reject", None),
    ("[1]", "reject", None),
    ('{"id":"5",%s,%s} x' % (T, B), "reject", None),
    ("{%s}" % T, "reject", None),
    ('{"id":"7"}', "reject", None),
    ('{"id":"8",%s,"actor":null}' % T, "reject", None),
    ('{"id":"9",%s,"repo":"x"}' % T, "reject", None),
    ('{"id":"10",%s,"created_at":"soon"}' % T, "reject", None),
    ('{"id":"11",%s}' % T, None, "{}"),
    ('{"id":12,%s}' % T, None, "{}"),
    ('{"id":"13",%s,%s,"payload":null}' % (T, B), None, "{}"),
    ('{"id":"14",%s,%s,"payload":[]}' % (T, B), None, "{}"),
    ('{"id":"15",%s,%s,"payload":{"a":["x\\u0000\\u0000y"]}}' % (T, B), None, {"a": ["xy"]}),
    ('{"id":"16",%s,%s,"payload":{"a":"x\\\\u0000y"}}' % (T, B), None, {"a": "x\\u0000y"}),
    ('{"id":"17",%s,%s,"payload":{"k\\u0000":1}}' % (T, B), "reject", None),
    ('{"id":"18",%s,"actor":{"login":"a\\u0000"}}' % T, "reject", None),
    ('{"id":"19",%s,%s,"payload":{"a":NaN}}' % (T, B), "reject", None),
    ('{"id":"20",%s,%s,"payload":{"a":1,"a":2}}' % (T, B), None, {"a": 2}),
    ('{"id":"1",%s,%s,"payload":{"late":true}}' % (T, B), None, {"late": True}),
    ('{"id":"22",%s,%s},{"id":"23",%s,%s}' % (T, B, T, B), "reject", None),
    ('{"id":"24",%s,%s,"payload":{"a":"\\u0000\\":"}}' % (T, B), None, {"a": '":'}),
    ('{"id":"25",%s,"created_at":"2024-01-08T17:09:10.5+02:00"}\r' % T, None, "{}"),
    ('{"id":"26",%s,"payload":0}' % T, None, "{}"),
    ('{"id":"27",%s,"payload":"0"}' % T, None, "0"),
]


def _edge_frame(spark):
    rows = [("2024-01-08-0.json.gz", i + 1, line.encode()) for i, (line, _, _) in enumerate(EDGE_LINES)]
    # A second made-up file with one invalid UTF-8 byte: it must fail whole.
    rows += [("2024-01-08-1.json.gz", 1, b'{"id":"x\xff","type":"A"}'), ("2024-01-08-1.json.gz", 2, b'{"id":"99","type":"A"}')]
    # A name that is not an hourly file name is ignored.
    rows += [("2024-01-08-01.json.gz", 1, b'{"id":"98","type":"A"}')]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_edge_lines_outcomes(spark):
    out = {r.line_no: r for r in classify_lines(scan_archive(_edge_frame(spark))).collect()}
    assert {r.file_name for r in out.values()} == {"2024-01-08-0.json.gz"}
    for i, (_, expected, payload) in enumerate(EDGE_LINES, start=1):
        if expected == "blank":
            assert i not in out
            continue
        row = out[i]
        if expected == "reject":
            assert row.reject_reason is not None, i
        else:
            assert row.reject_reason is None, (i, row.reject_reason)
            want = payload if not isinstance(payload, str) else json.loads(payload) if payload != "0" else "0"
            assert json.loads(row.payload) == want, (i, row.payload)
    assert out[12].id == "12"
    assert str(out[24].created_at) == "2024-01-08 17:09:10.500000"


LONG = "1234567890" * 4 + "12"
# Lines made up for the test, with the reason for refusing each (None: accepted) and its id.
JUDGED_LINES = [
    ('{"id":"1",%s}] junk' % T, "trailing_data", None),
    ('{"id":"1",%s},1' % T, "trailing_data", None),
    ('{"id":12.0,%s}' % T, None, "12.0"),
    ('{"id":%s,%s}' % (LONG, T), None, LONG),
    ('{"id":"3",%s,"payload":%s}' % (T, "[" * 1100 + "]" * 1100), "beyond_parser_limits", None),
    ('{"id":"4",%s,"payload":{"n":%s}}' % (T, LONG), None, "4"),
    ('{"id":1,"id":2,%s}' % T, None, "2"),
    ('{"id":"8",%s,"payload":{"n":1},"payload":{"n":%s,"m":"\\u0000é"}}' % (T, LONG), None, "8"),
    ('{"id":"9",%s},"x"' % T, "trailing_data", None),
]
# Written times, and the wall time that is stored (None: the line is refused).
TIMES = {
    "2024": None, "2024-01": None, "2024-1-8": None, "2024-01-08": None, "2024-01-08T00:10:00 Europe/Paris": None, "2024-13-08T00:10Z": None,
    "2024-01-08T00:10Z": "2024-01-08 00:10:00", "20240108T001000Z": "2024-01-08 00:10:00",
    "2024-12-31T24:00:00Z": "2025-01-01 00:00:00", "2024-01-08T24:00:01Z": None, "2024-13-08T24:00Z": None,
    "2024-01-08T17:09:10.5+02:00": "2024-01-08 17:09:10.500000", "2024-01-08 00:10:59.123456": "2024-01-08 00:10:59.123456",
}


def test_lines_and_times_are_judged_by_their_exact_form(spark):
    lines = JUDGED_LINES + [('{"id":"t","type":"A","created_at":"%s"}' % t, None if ok else "bad_created_at", "t") for t, ok in TIMES.items()]
    rows = [("2024-01-08-0.json.gz", i, line.encode()) for i, (line, _, _) in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    out = {r.line_no: r for r in classify_lines(scan_archive(frame)).collect()}
    for i, (line, reason, ident) in enumerate(lines):
        assert out[i].reject_reason == reason, line[:90]
        if reason is None:
            assert out[i].id == ident, line[:90]
    assert json.loads(out[5].payload) == {"n": int(LONG)}
    assert json.loads(out[7].payload) == {"n": int(LONG), "m": "é"}
    stored = [str(out[len(JUDGED_LINES) + i].created_at) for i, ok in enumerate(TIMES.values()) if ok]
    assert stored == [ok for ok in TIMES.values() if ok]


def test_scan_counts_add_up(spark, sf_dir):
    counts = loading.archive_scan(spark, sf_dir).count()
    parsed = loading.parse_envelope(spark, sf_dir).count()
    rejected = loading.reject_rows(spark, sf_dir).count()
    assert parsed + rejected == counts
