"""Request validation against Python's own rules, feed keys, status and run names."""

import datetime as dt

import pytest

from barflow import jobs
from barflow.schemas import QUOTE_REQUESTS


def python_rules(symbol_text, look_back_text):
    """The form's checks as Python states them: str.strip() and int()."""
    symbol = symbol_text.strip()
    try:
        look_back = int(look_back_text)
    except ValueError:
        look_back = None
    if symbol == "":
        reason = "empty_symbol"
    elif look_back is None:
        reason = "look_back_not_integer"
    elif not 30 <= look_back <= 1825:
        reason = "look_back_out_of_range"
    else:
        reason = None
    if look_back is not None and not -2 ** 31 <= look_back < 2 ** 31:
        look_back = None
    return symbol, look_back, reason is None, reason


def _requests(spark, pairs):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, s, lb, ts) for i, (s, lb) in enumerate(pairs)], QUOTE_REQUESTS)


CASES = [("000001", "365"), (" 600000 ", "30"), ("abc", "1825"), ("", "365"), ("　\t", "365"),
         ("000002", "29"), ("000002", "1826"), ("000003", "x"), ("000003", "60.5"), ("000003", "1e3"),
         ("000003", ""), ("000004", "+365"), ("000004", "0365"), ("000004", "３６５"),
         ("000004", "3_65"), ("000004", " 365\n"), ("000004", "3__65"), ("000004", "_365"), ("000004", "-40"),
         ("　000005　", "99999999999999999999")]


def test_validation_matches_python_on_landed_requests(spark, odd_dir):
    raw = jobs._requests(spark, odd_dir).collect()
    out = {r.request_id: r for r in jobs.validate_requests(spark, odd_dir).collect()}
    assert len(out) == len(raw)
    for q in raw:
        r = out[q.request_id]
        assert (r.symbol, r.look_back, r.valid, r.reason) == python_rules(q.symbol_text, q.look_back_text)


def test_series_status_counts(spark, odd_dir):
    status = jobs.series_status(spark, odd_dir)
    bars = jobs._bars(spark, odd_dir)
    clean = jobs.clean_bars(spark, odd_dir)
    raw_n = {r[0]: r[1] for r in bars.groupBy("symbol").count().collect()}
    clean_n = {r[0]: r[1] for r in clean.groupBy("symbol").count().collect()}
    for r in status.collect():
        assert r.raw_rows == raw_n.get(r.symbol, 0) and r.bars == clean_n.get(r.symbol, 0)
        want = ("no_data" if r.raw_rows == 0 else "empty_after_clean" if r.bars == 0
                else "insufficient_history" if r.bars < r.look_back + 2 else "ok")
        assert r.status == want
