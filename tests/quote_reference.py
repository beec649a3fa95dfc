"""Plain-Python restatements of the quote line rules, for tests."""

from __future__ import annotations

import csv
import datetime as dt
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
DATE = re.compile(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def parse_date(text):
    if text is None or not DATE.match(text):
        return None
    d, m, y = text.split("-")
    if m.lower() not in MONTHS:
        return None
    try:
        return dt.date(int(y), MONTHS.index(m.lower()) + 1, int(d))
    except ValueError:
        return None


def split(line):
    body = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([body]))


def data_lines(rows):
    return [r for r in rows if r["line_no"] != 1 and r["line"].strip() != ""]


def reasons(line):
    f = split(line)
    if len(f) != 7:
        return ["field_count"]
    out = []
    if parse_date(f[1]) is None:
        out.append("bad_date")
    if any(not DECIMAL.match(p) for p in f[2:]):
        out.append("bad_price")
    return out


def clean_rows(rows):
    out = []
    for r in data_lines(rows):
        if not reasons(r["line"]):
            f = split(r["line"])
            out.append((f[0], parse_date(f[1]), *[float(p) for p in f[2:]], r["line_id"],
                        r["file_name"], r["line_no"]))
    return out


FIXED_TS = re.compile(r"^ *([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")


def fixed_row(line):
    def cut(start, width):
        return line[start - 1:start - 1 + width]

    def num(text):
        t = text.strip(" ")
        return float(t) if DECIMAL.match(t) else None

    m = FIXED_TS.match(cut(7, 24))
    ts = None
    if m:
        d, mo, y, h, mi, s = (int(x) for x in m.groups())
        try:
            ts = dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            ts = None
    return (cut(1, 6).strip(" "), ts, *[num(cut(31 + 7 * i, 7)) for i in range(5)])
