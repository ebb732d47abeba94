"""Plain-Python implementations of the loaders' rules, for comparison in tests.

They follow the written format rules line by line and are deliberately
simple: slow, single-threaded and independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

# ---------------------------------------------------------------- CSV lines


def csv_fields(line: str):
    """The eight-or-other field list of a CSV line, or None if it breaks quoting."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def _date(text: str, fmt: str, shape: str):
    if not re.fullmatch(shape, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def csv_parse(line: str):
    """(good, values) of a CSV line; values are typed, empty fields None."""
    fields = csv_fields(line)
    if fields is None or len(fields) != 8:
        return False, None
    vals = [f if f != "" else None for f in fields]
    date, amount = None, None
    if vals[0] is not None:
        date = _date(vals[0], "%Y/%m/%d", r"[0-9]{4}/[0-9]{2}/[0-9]{2}")
        if date is None:
            return False, None
    if vals[5] is not None:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", vals[5]):
            return False, None
        amount = Decimal(vals[5])
        if abs(amount) >= Decimal(10) ** 16:
            return False, None
        amount = amount.quantize(Decimal("0.01"))
    if vals[6] is not None and len(vals[6]) > 1:
        return False, None
    return True, (date, vals[1], vals[2], vals[3], vals[4], amount, vals[6], vals[7])


# ---------------------------------------------------------------- journals

_START = re.compile(r"[0-9]{4}/[0-9]{2}/[0-9]{2} ")
_HEADER = re.compile(r"([0-9]{4}/[0-9]{2}/[0-9]{2}) \* (.*)", re.S)
_LEG = re.compile(r"    ((?!;)[^ ]+(?: [^ ]+)*)(?: {2,}\$(-?[0-9]+\.[0-9]{2}))? *")


def journal_parse(file_id: int, book_id: int, body: str):
    """(postings, rejects) of one journal file, as tuples."""
    lines = [(l[:-1] if l.endswith("\r") else l) for l in body.split("\n")]
    blank = [re.fullmatch(r"\s*", l) is not None for l in lines]
    postings, rejects = [], []
    txns, current = [], None
    for no, line in enumerate(lines, start=1):
        if _START.match(line):
            current = [no]
            txns.append(current)
        elif current is None:
            if not blank[no - 1]:
                rejects.append((file_id, book_id, no, line))
        else:
            current.append(no)
    for txn in txns:
        first = txn[0]
        head = _HEADER.fullmatch(lines[first - 1])
        date = _date(head.group(1), "%Y/%m/%d", r".*") if head else None
        legs, bad = [], False
        for no in txn[1:]:
            line = lines[no - 1]
            if blank[no - 1]:
                continue
            m = _LEG.fullmatch(line)
            if not m:
                bad = True
                continue
            legs.append((m.group(1), Decimal(m.group(2)) if m.group(2) else None))
        omitted = [i for i, (_, a) in enumerate(legs) if a is None]
        total = sum((a for _, a in legs if a is not None), Decimal("0.00"))
        ok = head is not None and date is not None and not bad and legs and len(omitted) <= 1
        ok = ok and (len(omitted) == 1 or total == 0)
        if not ok:
            rejects.append((file_id, book_id, first, lines[first - 1]))
            continue
        for i, (account, amount) in enumerate(legs):
            filled = amount is None
            postings.append(
                (file_id, book_id, first, i, date, head.group(2), account, "$", -total if filled else amount, "*", filled)
            )
    return postings, rejects


# ---------------------------------------------------------------- rules


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _money(v):
    """The value as decimal(18,2) if it is exact there, else None."""
    if not _is_number(v):
        return None
    d = Decimal(v)
    q = d.quantize(Decimal("0.01")) if abs(d) < Decimal(10) ** 17 else None
    if q is None or q != d or abs(q) >= Decimal(10) ** 16:
        return None
    return q


def _int_list(rule, key):
    if key not in rule:
        return True, None, False
    v = rule[key]
    if _is_int(v):
        return True, [v], False
    if isinstance(v, list) and all(_is_int(x) for x in v):
        return True, list(v), True
    return False, None, False


def rules_parse(file_id: int, book_id: int, body: str):
    """(valid rules, rejects) of one rule file; rules as dicts, rejects as tuples."""
    try:
        items = json.loads(body, parse_float=Decimal)
    except ValueError:
        return [], [(file_id, book_id, None)]
    if not isinstance(items, list):
        return [], [(file_id, book_id, None)]
    valid, rejects = [], []
    for pos, rule in enumerate(items):
        ok = isinstance(rule, dict)
        if ok:
            payee = rule.get("payee")
            ok = isinstance(payee, str) or (
                isinstance(payee, list) and payee and all(isinstance(p, str) for p in payee)
            )
        legs = rule.get("postings") if ok else None
        if ok:
            ok = isinstance(legs, list) and len(legs) > 0
        parsed_legs = []
        if ok:
            for leg in legs:
                if not (isinstance(leg, list) and len(leg) in (1, 2) and isinstance(leg[0], str)):
                    ok = False
                    break
                if len(leg) == 1:
                    parsed_legs.append((leg[0], None, None, None, None))
                    continue
                amt = leg[1]
                if _money(amt) is not None:
                    parsed_legs.append((leg[0], _money(amt), None, None, None))
                elif isinstance(amt, list) and len(amt) in (2, 3) and all(_money(a) is not None for a in amt):
                    m = [_money(a) for a in amt] + [None]
                    parsed_legs.append((leg[0], None, m[0], m[1], m[2]))
                else:
                    ok = False
                    break
            ok = ok and sum(1 for l in parsed_legs if l[1] is None and l[2] is None) <= 1
        day_ok, days, day_list = _int_list(rule, "day") if ok else (False, None, False)
        dow_ok, dows, _ = _int_list(rule, "dow") if ok else (False, None, False)
        ok = ok and day_ok and dow_ok
        prob = Decimal(1)
        if ok and "probability" in rule:
            p = rule["probability"]
            ok = _is_number(p) and 0 <= p <= 1
            prob = Decimal(p) if ok else prob
        dates = {}
        for key in ("start", "end"):
            if ok and key in rule:
                v = rule[key]
                d = _date(v, "%Y/%m/%d", r"[0-9]{4}/[0-9]{2}/[0-9]{2}") if isinstance(v, str) else None
                ok = d is not None
                dates[key] = d
        if not ok:
            rejects.append((file_id, book_id, pos))
            continue
        valid.append(
            {
                "file_id": file_id,
                "book_id": book_id,
                "rule_pos": pos,
                "payees": [payee] if isinstance(payee, str) else list(payee),
                "once": "once" in rule,
                "days": days,
                "dows": None if day_list else dows,
                "probability": prob.quantize(Decimal("0.0001"), ROUND_HALF_UP),
                "start": dates.get("start"),
                "end": dates.get("end"),
                "legs": parsed_legs,
            }
        )
    return valid, rejects


def fires(rule: dict, start: dt.date, end: dt.date):
    """Days on which a typed rule fires within [start, end], with once_day."""
    lo = max(start, rule["start"] or start)
    hi = min(end, rule["end"] or end)
    out, d = [], lo
    while d <= hi:
        first = rule["once"] and d == lo
        by_day = rule["days"] is not None and d.day in rule["days"]
        by_dow = rule["dows"] is not None and d.weekday() in rule["dows"]
        if first or by_day or by_dow:
            out.append((d, bool(first)))
        d += dt.timedelta(days=1)
    return out


def price(rule: dict, once_day: bool):
    """Projected amounts of one occurrence's legs, in order."""
    weight = Decimal(1) if once_day else rule["probability"]
    cents = Decimal("0.01")
    amounts = []
    for _, amount, low, high, mode in rule["legs"]:
        if amount is not None:
            amounts.append((amount * weight).quantize(cents, ROUND_HALF_UP))
        elif low is not None:
            m = mode if mode is not None else (low + high) / 2
            amounts.append(((low + high + m) * weight / 3).quantize(cents, ROUND_HALF_UP))
        else:
            amounts.append(None)
    rest = sum((a for a in amounts if a is not None), Decimal("0.00"))
    return [(-rest if a is None else a) for a in amounts]
