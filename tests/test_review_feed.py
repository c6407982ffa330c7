"""The review feed parser checked line by line against Python's own JSON reader."""

import json

import numpy as np
import pytest
from giftmart.plans import analytics

IMAGE_FIELDS = ("small_image_url", "medium_image_url", "large_image_url", "attachment_type")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(np.float32(v))


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _images(v):
    if not isinstance(v, list):
        return None
    out = []
    for item in v:
        if not isinstance(item, dict):
            return None
        out.append(tuple(_text(item.get(f)) for f in IMAGE_FIELDS))
    return tuple(out)


def expected(line):
    try:
        obj = json.loads(line.strip())
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 10
    return (_float(obj.get("rating")), _text(obj.get("title")), _text(obj.get("text")),
            _images(obj.get("images")), _text(obj.get("asin")), _text(obj.get("parent_asin")),
            _text(obj.get("user_id")), _long(obj.get("timestamp")), _long(obj.get("helpful_vote")),
            obj.get("verified_purchase") if isinstance(obj.get("verified_purchase"), bool) else None)


def _row(r):
    images = None if r.images is None else tuple(tuple(i) for i in r.images)
    return (r.rating, r.title, r.text, images, r.asin, r.parent_asin, r.user_id, r.timestamp,
            r.helpful_vote, r.verified_purchase)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_feed_rows_match_python_reader(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = {r.line_no: r.line for r in spark.read.parquet(f"{data}/review_feed.parquet").collect()}
    got = {r.line_no: _row(r) for r in analytics.run_parse_review_feed(spark, data).collect()}
    assert set(got) == set(lines)
    for line_no, line in lines.items():
        assert got[line_no] == expected(line), line_no
