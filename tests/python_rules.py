"""Plain-Python statements of the landed-file rules, used as brute-force checks in tests."""

from __future__ import annotations

BOM = "\ufeff"


def parse_line(line: str, sep: str):
    """Fields of a line under the quoting rules, or None when a quoted field never closes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                c = line[j]
                if c == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == sep:
                        j += 1
                        break
                    buf.append('"')
                    j += 1
                    continue
                buf.append(c)
                j += 1
            fields.append("".join(buf) or None)
            i = j
        else:
            k = line.find(sep, i)
            k = n if k < 0 else k
            fields.append(line[i:k] or None)
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def strip_cr(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def classify_files(rows, suffix: str, sep: str, header_names, columns, required):
    """(good rows, quarantined rows) for landed lines ``rows`` of (file_name, line_no, value)."""
    files: dict[str, list] = {}
    for file_name, line_no, value in rows:
        if file_name.endswith(suffix):
            files.setdefault(file_name, []).append((line_no, value))
    good, bad = [], []
    for file_name, lines in files.items():
        lines.sort()
        by_no = dict(lines)
        if 1 not in by_no:
            bad += [(file_name, line_no, "missing_header", value) for line_no, value in lines]
            continue
        header = strip_cr(by_no[1])
        header = header[1:] if header.startswith(BOM) else header
        header_fields = parse_line(header, sep) or []
        rejected = any(r not in header_fields for r in required)
        for line_no, value in lines:
            if line_no == 1:
                continue
            line = strip_cr(value)
            fields = parse_line(line, sep)
            if line == "":
                reason = "blank"
            elif line == header:
                reason = "header"
            elif fields is None:
                reason = "unclosed_quote"
            elif len(fields) < len(header_fields):
                reason = "short"
            elif len(fields) > len(header_fields):
                reason = "long"
            elif rejected:
                reason = "missing_columns"
            else:
                reason = None
            if reason:
                bad.append((file_name, line_no, reason, value))
            else:
                bound = []
                for name in header_names:
                    bound.append(fields[header_fields.index(name)] if name in header_fields else None)
                good.append((file_name, line_no, *bound))
    return good, bad
