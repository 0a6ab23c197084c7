"""Plain-Python versions of jobs that have no SQL statement, used as test oracles.

They work row by row on small inputs and are deliberately written
differently from the Spark jobs (state machines, union-find).
"""

from __future__ import annotations

import re

LAYOUT = (
    "participant_id", "name", "sex", "age", "height_cm", "weight_kg", "team", "code", "edition", "year",
    "season", "city", "category", "event", "outcome",
)
INTS = {"participant_id": 2**63 - 1, "age": 2**31 - 1, "year": 2**31 - 1}
DECIMALS = ("height_cm", "weight_kg")


def split_rfc4180(text: str):
    """Fields of one line, or None when quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                c = text[i]
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(c)
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def parse_line(text: str):
    """(values, None) for a valid data line, (None, reason) otherwise."""
    fields = split_rfc4180(text)
    if fields is None:
        return None, "quote"
    if len(fields) != len(LAYOUT):
        return None, "count"
    values = {}
    for name, raw in zip(LAYOUT, fields):
        v = None if raw == "NA" else raw
        if v is not None and name in INTS:
            if not re.fullmatch(r"[+-]?\d+", v) or abs(int(v)) > INTS[name]:
                return None, name
            v = int(v)
        elif v is not None and name in DECIMALS:
            try:
                v = float(v)
            except ValueError:
                return None, name
            if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", fields[LAYOUT.index(name)]):
                return None, name
        values[name] = v
    return values, None


def ingest(lines):
    """Rows (file_name, line_no, line, received_at) -> (parsed dict rows, quarantined keys)."""
    parsed, bad = [], []
    for file_name, line_no, line, received_at in lines:
        if line_no <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        values, reason = parse_line(text)
        if values is None:
            bad.append((file_name, line_no))
        else:
            parsed.append({**values, "file_name": file_name, "line_no": line_no, "received_at": received_at})
    return parsed, bad


def redeliveries(lines):
    """{file_name: (original_file, lines)} of files repeating an earlier delivery."""
    files = {}
    for file_name, line_no, line, received_at in lines:
        files.setdefault(file_name, {"at": received_at, "lines": {}})["lines"][line_no] = line
    by_content = {}
    for name, f in files.items():
        content = tuple(f["lines"][k] for k in sorted(f["lines"]))
        by_content.setdefault(content, []).append((f["at"], name))
    out = {}
    for content, members in by_content.items():
        members.sort()
        origin = members[0][1]
        for _, name in members[1:]:
            out[name] = (origin, len(content))
    return out


def components(edges):
    """Union-find over (a, b) pairs: {node: (smallest node of its group, group size)}."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        low = min(members)
        for m in members:
            out[m] = (low, len(members))
    return out
