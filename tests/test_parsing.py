"""Parsers on small hand-built lines, including malformed ones."""

from __future__ import annotations
from ratingsmith.sources.history_lists import parse_history_lists
from ratingsmith.sources.logs import extract_payloads, parse_events
from ratingsmith.sources.rating_files import classify_rating_lines, scan_ratings

MARK = "PRODUCT_RATING_PREFIX:"


def test_rating_lines(spark):
    # Made-up export lines for the test, several deliberately malformed.
    lines = spark.createDataFrame([
        (1, "7,101,4.5,1580511599"), (2, " 7 , 101 , 4 , 1580511599 \r"), (3, "7,101,4,5"),
        (4, "7,101,n/a,1"), (5, "7,101,,1"), (6, "7,101,3"), (7, ""), (8, "7,101,3,9,extra"),
        (9, "7,101,4.,1"), (10, "-7,+101,-1.5,1"),
    ], "line_no bigint, line string")
    rows = {r.line_no: r for r in scan_ratings(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 8, 10]
    assert rows[2].score == 4.0 and rows[2].rated_at == 1580511599
    assert (rows[3].score, rows[3].rated_at) == (4.0, 5)
    assert (rows[10].user_id, rows[10].product_id, rows[10].score) == (-7, 101, -1.5)
    reasons = {r.line_no: r.reason for r in classify_rating_lines(lines).collect() if r.reason}
    assert reasons == {4: "number", 5: "number", 6: "fields", 7: "fields", 9: "number"}


def _records(spark, values):
    import datetime
    ts = datetime.datetime(2020, 12, 1)
    return spark.createDataFrame([(i, 0, ts, None, v) for i, v in enumerate(values)],
                                 "log_offset bigint, log_partition int, logged_at timestamp, "
                                 "record_key string, value string")


def test_log_events(spark):
    # Made-up log lines for the test.
    records = _records(spark, [
        f"INFO x - {MARK}7|101|4.5|1580511599",
        f"INFO x - {MARK} 8 | 102 | 3 | 1580511600 ",
        f"x {MARK}9|103|5|1580511601{MARK}1|2|3|4",
        f"x {MARK}",
        f"x {MARK.lower()}1|2|3|4",
        "PRODUCT_RATING_PREFIX=enabled",
        f"x {MARK}1|2|3",
        f"x {MARK}1|2|n/a|4",
        None,
        f"x {MARK}10|104|2|1580511602|retry=1",
    ])
    got = {r.event_id: (r.user_id, r.product_id, r.score, r.event_ts) for r in parse_events(records).collect()}
    assert got == {0: (7, 101, 4.5, 1580511599), 1: (8, 102, 3.0, 1580511600),
                   2: (9, 103, 5.0, 1580511601), 9: (10, 104, 2.0, 1580511602)}
    payloads = {r.log_offset: (r.record_key, r.payload) for r in extract_payloads(records).collect()}
    assert payloads[2] == ("9", "9|103|5|1580511601")
    assert payloads[1] == ("8", "8 | 102 | 3 | 1580511600")
    assert 3 not in payloads and 4 not in payloads and 5 not in payloads
    assert payloads[6] == ("1", "1|2|3")


def test_history_lists(spark):
    # Made-up exported lists for the test, with malformed entries.
    lists = spark.createDataFrame([
        ("userId:7", [" 101 : 4.5 ", "102", "103:", "x:1", "101:3"]),
        ("userId:8", []),
    ], "list_key string, entries array<string>")
    got = [(r.user_id, r.position, r.product_id, r.score) for r in parse_history_lists(lists).collect()]
    assert sorted(got) == [(7, 1, 101, 4.5), (7, 5, 101, 3.0)]


def test_kafka_records_map_to_log_records(spark):
    import datetime

    from ratingsmith.sources.topics import from_kafka_records, partitioned_offset

    ts = datetime.datetime(2020, 12, 1)
    # A made-up topic record for the test.
    raw = spark.createDataFrame(
        [(b"7", f"x {MARK}7|101|4.5|1580511599".encode(), "log", 3, 42, ts)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    records = from_kafka_records(raw)
    events = parse_events(records).collect()
    assert [(e.event_id, e.user_id, e.product_id) for e in events] == [(42, 7, 101)]
    assert partitioned_offset(records).first().log_offset == 42 * 65536 + 3
