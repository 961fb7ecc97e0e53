"""Random quote payloads: Spark's decoder against a Python statement of the rules."""

import json
import math
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from tidemark.operators import decode as D
from tidemark.schemas import FEED

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SENT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _reject_constant(_):
    raise ValueError("not JSON")


def field_text(v):
    """A field's text as the decoder sees it: strings as they are, other JSON as text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def finite(text):
    if text is None or not NUMBER.match(text):
        return None
    x = float(text)
    return x if math.isfinite(x) else None


def expected(payload):
    """(reason, row) for one payload, written from the validity rules."""
    if payload is None:
        return "not_json", None
    try:
        text = payload.decode("utf-8")
        m = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(m, dict):
        return "not_json", None
    if m.get("s") is None:
        return "no_symbol", None
    prices = [finite(field_text(m.get(k))) for k in ("a", "A", "b", "B")]
    if any(p is None for p in prices):
        return "bad_price", None
    t = field_text(m.get("timestamp"))
    if t is None or not NUMBER.match(t) or not math.isfinite(float(t)):
        return "no_time", None
    micros = int((Decimal(t) * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    ts = datetime(1970, 1, 1) + timedelta(microseconds=micros)
    return None, (field_text(m["s"]), *prices, ts)


def random_payload(rnd):
    # Made-up quote messages, most valid, many broken in one or more ways.
    def price():
        return rnd.choice(['"%.8f"' % rnd.uniform(0.001, 50000), "%.4f" % rnd.uniform(1, 100), '"1e3"',
                           '"NaN"', '"abc"', '""', '"-"', '"1e400"', "null", "true", '" 1.5"', '"+2.5"', '".5"',
                           '{"x": 1}'])

    parts = {"u": str(rnd.randint(1, 10**12)), "s": rnd.choice(['"ZOLUSDX"', '"ab c"', "null", "12", '""']),
             "b": price(), "B": price(), "a": price(), "A": price(),
             "timestamp": rnd.choice(["%.6f" % rnd.uniform(1.7e9, 1.8e9), '"%.3f"' % rnd.uniform(1.7e9, 1.8e9),
                                      '"abc"', "null", "1e400", '"1e9"'])}
    for k in list(parts):
        if rnd.random() < 0.05:
            del parts[k]
    body = "{" + ", ".join(f'"{k}": {v}' for k, v in parts.items()) + "}"
    shape = rnd.random()
    if shape < 0.04:
        return None
    if shape < 0.08:
        return body[: rnd.randint(0, len(body) - 1)].encode()
    if shape < 0.10:
        return rnd.choice([b"null", b"[]", b"ping", b"", b"\xff\xfe", b"{'s': 'X'}", b'{"s": "X"} x'])
    return body.encode()


def test_random_quotes_follow_the_rules(spark):
    rnd = random.Random(2024)
    payloads = [random_payload(rnd) for _ in range(3000)]
    feed = spark.createDataFrame([(i, 0, "book-ticker", SENT, p) for i, p in enumerate(payloads)], FEED)
    parsed = D.parse_quotes(feed).collect()
    assert len(parsed) == len(payloads)
    mismatches = []
    for r in parsed:
        reason, row = expected(payloads[r["feed_offset"]])
        got_row = None if r["reason"] else (r["symbol"], r["ask_price"], r["ask_qty"], r["bid_price"], r["bid_qty"], r["ts"])
        want_row = row
        if r["reason"] != reason or got_row != want_row:
            mismatches.append((payloads[r["feed_offset"]], r["reason"], reason, got_row, want_row))
    assert not mismatches, mismatches[:3]
    assert {r["reason"] for r in parsed} == {None, "not_json", "no_symbol", "bad_price", "no_time"}


def expected_post(payload):
    if payload is None:
        return "not_json", None
    try:
        m = json.loads(payload.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(m, dict):
        return "not_json", None
    text = field_text(m.get("text"))
    if text is None:
        return "no_text", None
    ms = field_text(m.get("timestamp_ms"))
    if ms is None or not re.fullmatch(r"[0-9]+", ms):
        return "bad_time", None
    ts = datetime(1970, 1, 1) + timedelta(milliseconds=int(ms))
    rcv_text = field_text(m.get("receivedat"))
    rcv = None
    if rcv_text is not None and NUMBER.match(rcv_text) and math.isfinite(float(rcv_text)):
        micros = int((Decimal(rcv_text) * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        rcv = datetime(1970, 1, 1) + timedelta(microseconds=micros)
    sid = field_text(m.get("id"))
    sid = int(sid) if sid is not None and re.fullmatch(r"-?[0-9]+", sid) and abs(int(sid)) < 2**63 else None
    return None, (sid, ts, rcv, text)


def random_post(rnd):
    # Made-up post messages: texts with escapes, raw Unicode and white space; notices; broken fields.
    text = rnd.choice(['"zolcoin up"', '"caf\\u00e9  \\t x"', '"m\\u00fcnze \\ud83e\\udd21"', '"raw müll 💎"',
                       '""', '"   "', "null", '"RT @a: $ZOL\\nnext"'])
    parts = {"id": rnd.choice([str(rnd.randint(1, 2**62)), '"123"', "null", "1.5"]),
             "text": text,
             "timestamp_ms": rnd.choice(['"%d"' % rnd.randint(1_700_000_000_000, 1_800_000_000_000), "%d" % rnd.randint(1_700_000_000_000, 1_800_000_000_000),
                                         '"17x"', "null", "1.7e12", '" 1700000000000"']),
             "receivedat": rnd.choice(["%.6f" % rnd.uniform(1.7e9, 1.8e9), '"%.2f"' % rnd.uniform(1.7e9, 1.8e9),
                                       '"abc"', "null", "1e400"]),
             "user": '{"name": "u1", "id": 5}'}
    for k in list(parts):
        if rnd.random() < 0.07:
            del parts[k]
    body = "{" + ", ".join(f'"{k}": {v}' for k, v in parts.items()) + "}"
    shape = rnd.random()
    if shape < 0.03:
        return None
    if shape < 0.06:
        return body[: rnd.randint(0, len(body) - 1)].encode()
    if shape < 0.09:
        return rnd.choice([b'{"limit": {"track": 3}}', b'{"delete": {"status": {"id": 1}}}', b"[]", b""])
    return body.encode("utf-8")


def test_random_posts_follow_the_rules(spark):
    rnd = random.Random(77)
    payloads = [random_post(rnd) for _ in range(3000)]
    feed = spark.createDataFrame([(i, 0, "posts-zolcoin", SENT, p) for i, p in enumerate(payloads)], FEED)
    parsed = D.parse_posts(feed).collect()
    mismatches = []
    for r in parsed:
        reason, row = expected_post(payloads[r["feed_offset"]])
        got = None if r["reason"] else (r["source_id"], r["ts"], r["received_at"], r["text"])
        if r["reason"] != reason or got != row:
            mismatches.append((payloads[r["feed_offset"]], r["reason"], reason, got, row))
    assert not mismatches, mismatches[:3]
    assert {r["reason"] for r in parsed} == {None, "not_json", "no_text", "bad_time"}
