"""Row-at-a-time models of the decoders and the command replay, written as
directly as possible from the rules, to check the set-based Spark versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TYPES = ["Benefits Claim", "FOIA Request", "Permit Application", "Appeal"]
STATUSES = ["New", "In Review", "Pending Info", "Approved", "Denied", "Closed"]
TERMINAL = ["Approved", "Denied", "Closed"]
PRIORITIES = ["Low", "Medium", "High", "Urgent"]
SLA = {"Urgent": 5, "High": 12, "Medium": 21}


class Digits(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _json(value):
    if isinstance(value, Digits):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value):
    return value if value is None or isinstance(value, str) else _json(value)


def parse(body):
    """(ok, value): ok is False when the body is not valid JSON."""
    try:
        return True, json.loads(body, parse_float=Digits, parse_int=Digits)
    except (ValueError, TypeError):
        return False, None


def path_id(segment):
    s = segment.strip()
    if re.fullmatch(r"-?[0-9]+", s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def decode_command(seq, ts, method, path, body):
    op = "unknown"
    segment = None
    m = re.fullmatch(r"/api/cases/([^/]+)/(status|notes)", path)
    if method == "POST" and re.fullmatch(r"/api/cases/?", path):
        op = "create"
    elif m and method == "PATCH" and m.group(2) == "status":
        op, segment = "set_status", m.group(1)
    elif m and method == "POST" and m.group(2) == "notes":
        op, segment = "add_note", m.group(1)
    fields = {}
    raw = error = None
    if body is not None and body != "":
        ok, value = parse(body)
        if not ok:
            raw, error = body, "malformed_body"
        elif isinstance(value, dict):
            fields = value
    get = lambda k: _text(fields.get(k))
    actor = get("officer") if op == "set_status" else get("author") if op == "add_note" else None
    return {
        "seq": seq,
        "ts": ts,
        "op": op,
        "case_id": path_id(segment) if segment is not None else None,
        "citizen_name": get("citizenName"),
        "case_type": get("caseType"),
        "priority": get("priority"),
        "status": get("status"),
        "actor": actor,
        "note_body": get("body"),
        "file_name": get("fileName"),
        "raw": raw,
        "decode_error": error,
    }


def replay(cases, notes, commands, intake_body="Case created through the online intake form."):
    """Applies decoded commands one at a time in seq order.

    Returns (cases by id, appended notes, rejects, transitions)."""
    state = {c["id"]: dict(c) for c in cases}
    next_id = max(state, default=0)
    next_note = max((n["id"] for n in notes), default=0)
    appended, rejects, moves = [], [], []

    def note(seq, op, case_id, author, body, ts):
        nonlocal next_note
        next_note += 1
        appended.append({"seq": seq, "op": op, "id": next_note, "case_id": case_id, "author": author, "body": body, "created_at": ts})

    for c in sorted(commands, key=lambda c: c["seq"]):
        op, seq, ts = c["op"], c["seq"], c["ts"]
        reason = None
        if op == "unknown":
            reason = "unknown_route"
        elif c["decode_error"]:
            reason = "malformed_body"
        elif op == "create":
            if not c["citizen_name"] or not c["case_type"]:
                reason = "missing_name_or_type"
            elif c["case_type"] not in TYPES:
                reason = "unknown_case_type"
        elif op == "set_status":
            if c["status"] not in STATUSES:
                reason = "invalid_status"
        elif op == "add_note":
            if not c["note_body"]:
                reason = "empty_body"
        if reason is None and op in ("set_status", "add_note") and c["case_id"] not in state:
            reason = "case_not_found"
        if reason:
            rejects.append((seq, op, reason))
            continue
        if op == "create":
            next_id += 1
            pr = c["priority"] if c["priority"] in PRIORITIES else "Medium"
            state[next_id] = {
                "id": next_id,
                "case_number": f"CSA-2026-{next_id:06d}",
                "citizen_name": c["citizen_name"],
                "case_type": c["case_type"],
                "status": "New",
                "priority": pr,
                "assigned_officer": None,
                "sla_due_date": ts + dt.timedelta(days=SLA.get(pr, 30)),
                "created_at": ts,
                "updated_at": ts,
                "closed_at": None,
                "_created_seq": seq,
            }
            note(seq, "create", next_id, "Intake System", intake_body, ts)
        elif op == "set_status":
            case = state[c["case_id"]]
            moves.append((seq, ts, case["id"], case["status"], c["status"]))
            case["status"] = c["status"]
            if c["actor"]:
                case["assigned_officer"] = c["actor"]
            case["updated_at"] = ts
            if c["status"] in TERMINAL:
                case["closed_at"] = case["closed_at"] or ts
            else:
                case["closed_at"] = None
            note(seq, "set_status", case["id"], c["actor"] or "Case Officer", f'Status changed to "{c["status"]}".', ts)
        else:
            case = state[c["case_id"]]
            case["updated_at"] = ts
            note(seq, "add_note", case["id"], c["actor"] or "Case Officer", c["note_body"], ts)
    return state, appended, rejects, moves


def decode_patch(seq, ts, path, body):
    if path == "/api/loadgen":
        name, lg = "loadgen", True
    elif path.startswith("/api/scenarios/"):
        name, lg = path[len("/api/scenarios/"):], False
    else:
        name, lg = None, False
    ok, value = parse(body) if body not in (None, "") else (False, None)
    if not ok or not isinstance(value, dict):
        return {"seq": seq, "ts": ts, "name": name, "enabled": None, "intensity": None, "reject_reason": "malformed_body"}
    e = value.get("running" if lg else "enabled")
    enabled = e if isinstance(e, bool) else None
    n = value.get("rps" if lg else "intensity")
    intensity = None
    if isinstance(n, (int, float)) and not isinstance(n, bool) and math.isfinite(n):
        intensity = max(0, math.trunc(n))
        intensity = min(intensity, 100) if lg else intensity
    beyond = intensity is not None and intensity >= 2**31
    intensity = None if beyond else intensity
    if not (lg or name in ("HIGH_CPU", "DB_FAILURE_RATE", "BACKEND_SLOWDOWN")):
        reason = "unknown_setting"
    elif beyond:
        reason = "out_of_range"
    elif enabled is None and intensity is None:
        reason = "no_fields"
    else:
        reason = None
    return {"seq": seq, "ts": ts, "name": name, "enabled": enabled, "intensity": intensity, "reject_reason": reason}


def apply_patches(settings, patches):
    """Final settings after counted patches in seq order."""
    state = {s["name"]: dict(s) for s in settings}
    for p in sorted(patches, key=lambda p: p["seq"]):
        if p["reject_reason"] is not None:
            continue
        s = state[p["name"]]
        if p["enabled"] is not None:
            s["enabled"] = p["enabled"]
        if p["intensity"] is not None:
            s["intensity"] = p["intensity"]
        s["updated_at"] = p["ts"]
    return state
