"""Brute-force model of change application: one change at a time, in seq order.

Used only to check the set-based engine on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tokodata.schema import ENTITY_TABLES, FACT_SALES


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)


def _typed(column, text):
    if text is None:
        return None, True
    if column == "quantity":
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return None, False
        if d != d.to_integral_value() or not (-(2**31) <= d <= 2**31 - 1):
            return None, False
        return int(d), True
    if column in ("unit_price", "line_total"):
        try:
            d = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        if abs(d) >= Decimal("1e16"):
            return None, False
        return d, True
    if column == "sale_date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return None, False
        try:
            return dt.date.fromisoformat(text), True
        except ValueError:
            return None, False
    return text, True


def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def serial_apply(tables: dict[str, list[tuple]], changes, ops=None, entities=None):
    """Apply changes (dicts with seq, entity, op, key, body) to copies of tables.

    Returns ({seq: (entity, op, key, status)}, {table: [rows]}).
    """
    state = {}
    for spec in ENTITY_TABLES.values():
        k = spec.column_names.index(spec.key)
        index: dict = {}
        for r in tables.get(spec.name, []):
            index.setdefault(r[k], []).append(list(r))
        state[spec.name] = index
    outcomes = {}
    for ch in sorted(changes, key=lambda c: c["seq"]):
        op = ch["op"].strip().lower()
        entity = ch["entity"]
        if entities is not None and entity not in entities:
            continue
        if ops is not None and op not in ops:
            continue
        spec = ENTITY_TABLES.get(entity)
        if spec is None:
            outcomes[ch["seq"]] = (entity, op, ch["key"], 400)
            continue
        index = state[spec.name]
        cols = spec.column_names
        obj = _parse(ch["body"])

        def exists(key):
            return key is not None and bool(index.get(key))

        if op == "insert":
            key = _text(obj.get(spec.key)) if obj is not None else None
            if obj is None or any(c not in obj for c in cols):
                status = 400
            elif key is None or exists(key):
                status = 409
            else:
                typed = [_typed(c, _text(obj[c])) if spec is FACT_SALES else (_text(obj[c]), True) for c in cols]
                if not all(ok for _, ok in typed):
                    status = 500
                else:
                    index.setdefault(key, []).append([v for v, _ in typed])
                    status = 201
        elif op == "update":
            key = ch["key"]
            fields = [c for c in cols if c != spec.key and obj is not None and c in obj]
            if obj is None or not fields:
                status = 400
            elif not exists(key):
                status = 404
            else:
                typed = {c: _typed(c, _text(obj[c])) if spec is FACT_SALES else (_text(obj[c]), True) for c in fields}
                if not all(ok for _, ok in typed.values()):
                    status = 500
                else:
                    for r in index[key]:
                        for c, (v, _) in typed.items():
                            r[cols.index(c)] = v
                    status = 200
        elif op == "delete":
            key = ch["key"]
            if exists(key):
                index[key] = []
                status = 200
            else:
                status = 404
        else:
            key = ch["key"]
            status = 400
        outcomes[ch["seq"]] = (entity, op, key, status)
    return outcomes, {n: [tuple(r) for rows in index.values() for r in rows] for n, index in state.items()}
