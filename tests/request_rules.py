"""Pure Python reference implementation of the scoring service's request validation rules."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal

from clicksieve.columns import ID_COLUMNS
from tests.support import read_records


def _parse_non_negative_int(value):
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    is_number = isinstance(value, (int, Decimal)) and not isinstance(value, bool)
    return (
        int(value) if is_number and 0 <= value < 2**63 and value == int(value) else None
    )


def _parse_time(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?",
        text or "",
        re.ASCII,
    )
    try:
        return datetime.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _validate_request(request):
    """Return the request's clicks if it is valid, otherwise the rejection reason."""
    if request["endpoint"] not in ("/predict", "/predict/ad-click", "/batch-predict"):
        return "unknown_endpoint"
    try:
        body = json.loads(request["body"] or "", parse_float=Decimal)
    except ValueError:
        return "malformed_body"
    if not isinstance(body, dict):
        return "malformed_body"
    clicks = body.get("clicks") if request["endpoint"] == "/batch-predict" else [body]
    if not isinstance(clicks, list):
        return "missing_clicks"
    for click in clicks:
        if not isinstance(click, dict) or not isinstance(
            click.get("click_time"), str | None
        ):
            return "invalid_click"
        if any(_parse_non_negative_int(click.get(name)) is None for name in ID_COLUMNS):
            return "invalid_click"
    return clicks


def classify_requests(data_dir):
    """Deduplicate requests by ID and return the accepted clicks and rejected requests in request ID order."""
    accepted, rejected = [], []
    for _, request in sorted(
        {
            row["request_id"]: row for row in read_records(data_dir, "score_requests")
        }.items()
    ):
        clicks_or_reason = _validate_request(request)
        if isinstance(clicks_or_reason, str):
            rejected.append({**request, "reason": clicks_or_reason})
            continue
        for click_no, click in enumerate(clicks_or_reason):
            click_time = _parse_time(click.get("click_time"))
            time_fields = {
                "event_timestamp": click_time or request["received_at"],
                "time_defaulted": click_time is None,
            }
            ids = {name: _parse_non_negative_int(click[name]) for name in ID_COLUMNS}
            accepted.append({**request, "click_no": click_no, **ids, **time_fields})
    return accepted, rejected
