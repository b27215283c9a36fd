"""Plain-Python models of the detection semantics, used as test oracles.

Each function is a direct, slow restatement of one operator's contract, independent of the
Spark plans it checks.
"""

from __future__ import annotations

import ipaddress
import re
import socket
import struct
import urllib.parse

import regex as pyregex


# ---- packets ---------------------------------------------------------------------------

def decode_frame(frame: bytes, link_type):
    """(reason, fields) where fields = (ip_proto, src, sport, dst, dport, seq, payload)."""
    n = len(frame)

    def eth():
        if n < 14:
            return None, None, False
        et = struct.unpack_from(">H", frame, 12)[0]
        off = 14
        for _ in range(2):
            if et in (0x8100, 0x88A8, 0x9100):
                if n < off + 4:
                    return et, off, False
                et = struct.unpack_from(">H", frame, off + 2)[0]
                off += 4
        return et, off, True

    def sll():
        if n < 16:
            return None, 16, False
        return struct.unpack_from(">H", frame, 14)[0], 16, True

    if link_type == 1:
        et, off, ok = eth()
    elif link_type == 113:
        et, off, ok = sll()
    elif link_type is None:
        et, off, ok = eth()
        if not (ok and et in (0x0800, 0x86DD)):
            e2, o2, k2 = sll()
            if k2 and e2 in (0x0800, 0x86DD):
                et, off, ok = e2, o2, k2
    else:
        return "truncated", None
    if not ok:
        return "truncated", None
    if et not in (0x0800, 0x86DD) or off >= n:
        return ("not ip", None) if et not in (0x0800, 0x86DD) else ("truncated", None)
    ver = frame[off] >> 4
    if et == 0x0800 and ver == 4:
        ihl = (frame[off] & 15) * 4
        if n < off + 20 or ihl < 20 or n < off + ihl:
            return "truncated", None
        total = struct.unpack_from(">H", frame, off + 2)[0]
        frag = struct.unpack_from(">H", frame, off + 6)[0] & 0x1FFF
        proto = frame[off + 9]
        src = socket.inet_ntop(socket.AF_INET, frame[off + 12:off + 16])
        dst = socket.inet_ntop(socket.AF_INET, frame[off + 16:off + 20])
        if frag > 0:
            return "fragment", None
        l4, end = off + ihl, min(n, off + total)
    elif et == 0x86DD and ver == 6:
        if n < off + 40:
            return "truncated", None
        plen = struct.unpack_from(">H", frame, off + 4)[0]
        proto = frame[off + 6]
        src = socket.inet_ntop(socket.AF_INET6, frame[off + 8:off + 24])
        dst = socket.inet_ntop(socket.AF_INET6, frame[off + 24:off + 40])
        l4, end = off + 40, min(n, off + 40 + plen)
    else:
        return "not ip", None
    if proto != 6:
        return "not tcp", (proto, src, None, dst, None, None, None)
    if n < l4 + 20:
        return "truncated", None
    doff = (frame[l4 + 12] >> 4) * 4
    if doff < 20 or n < l4 + doff:
        return "truncated", None
    sport, dport, seq = struct.unpack_from(">HHI", frame, l4)
    payload = frame[l4 + doff:end] if end > l4 + doff else b""
    fields = (6, src, sport, dst, dport, seq, payload)
    return ("no payload" if not payload else None), fields


# ---- reassembly ------------------------------------------------------------------------

def flow_key(src_ip, src_port, dst_ip, dst_port):
    if (src_ip, src_port) <= (dst_ip, dst_port):
        return (src_ip, src_port, dst_ip, dst_port), "a2b"
    return (dst_ip, dst_port, src_ip, src_port), "b2a"


def stitch(segments):
    """segments: iterable of (seq, packet_no, payload)."""
    out = bytearray()
    covered = None
    for seq, _pno, data in sorted((s for s in segments if s[2]), key=lambda s: (s[0], s[1])):
        skip = 0 if covered is None else max(covered - seq, 0)
        if skip < len(data):
            out += data[skip:]
        covered = seq + len(data) if covered is None else max(covered, seq + len(data))
    return bytes(out)


def streams_of(rows):
    """rows: dicts of segments. Returns {(cap, src, sport, dst, dport): (direction, bytes, n)}."""
    groups: dict = {}
    for r in rows:
        if not r["payload"]:
            continue
        key, d = flow_key(r["src_ip"], r["src_port"], r["dst_ip"], r["dst_port"])
        groups.setdefault((r["capture_id"], key, d), []).append((r["seq"], r["packet_no"], r["payload"]))
    out = {}
    for (cap, (a_ip, a_port, b_ip, b_port), d), segs in groups.items():
        ends = (a_ip, a_port, b_ip, b_port) if d == "a2b" else (b_ip, b_port, a_ip, a_port)
        out[(cap,) + ends] = (d, stitch(segs), len(segs))
    return out


# ---- text ------------------------------------------------------------------------------

def normalize(payload: bytes, to_lower=True) -> str:
    s = payload.decode("latin-1")
    if "%" in s:
        s = urllib.parse.unquote(s)
    return s.lower() if to_lower else s


def occurrences(text: str, pattern: str):
    out, i = [], text.find(pattern)
    while i >= 0:
        out.append((i, i + len(pattern)))
        i = text.find(pattern, i + 1)
    return out


# ---- rules -----------------------------------------------------------------------------

def blocks_of(body: str):
    """From the word alert and a blank to the next closing parenthesis, again and again."""
    found, at = [], 0
    while at < len(body):
        if body[at:at + 5].lower() == "alert" and body[at + 5:at + 6].isspace():
            end = body.find(")", at)
            if end < 0:
                break
            found.append(body[at:end + 1])
            at = end + 1
        else:
            at += 1
    return found


def skip_blanks(text: str, at: int) -> int:
    while at < len(text) and text[at].isspace():
        at += 1
    return at


def option_values(options: str, name: str):
    """(value, end) of every ``name: value ;``; a value is quoted text, or digits for sid."""
    at = 0
    while at < len(options):
        start, at = at, at + 1
        if options[start:start + len(name)].lower() != name:
            continue
        i = skip_blanks(options, start + len(name))
        if options[i:i + 1] != ":":
            continue
        i = skip_blanks(options, i + 1)
        stops = []
        if name == "sid":
            stop = i
            while stop < len(options) and options[stop] in "0123456789":
                stop += 1
            stops = [(i, stop, stop)] if stop > i else []
        elif options[i:i + 1] == '"' and name != "pcre":
            stop = options.find('"', i + 1)
            stops = [(i + 1, stop, stop + 1)] if stop >= 0 else []
        elif options[i:i + 2] == '"/':  # quotes may stand between the slashes
            slash = options.find("/", i + 2)
            while slash >= 0 and "\n" not in options[i:slash]:
                stop = options.find('"', slash)
                if stop >= 0:
                    stops.append((i + 1, stop, stop + 1))
                slash = options.find("/", slash + 1)
        for begin, stop, after in stops:
            end = skip_blanks(options, after)
            if options[end:end + 1] == ";":
                yield options[begin:stop], end + 1
                at = end + 1
                break


def says_nocase(text: str) -> bool:
    words = "".join(c if c.isalnum() or c == "_" else " " for c in text).lower().split()
    return "nocase" in words


def parse_block(text: str) -> dict:
    head, opened, rest = text.partition("(")
    tokens = head.split()
    header_ok = (bool(opened) and len(tokens) == 7 and tokens[0].lower() == "alert"
                 and all(c.isalnum() or c == "_" for c in tokens[1]) and set(tokens[4]) <= set("-<>"))
    rule = {"proto": None, "src": None, "sport": None, "arrow": None, "dst": None, "dport": None,
            "msg": None, "sid": None, "contents": None, "pcres": None}
    if header_ok:
        rule.update(zip(["proto", "src", "sport", "arrow", "dst", "dport"], tokens[1:]))
    errors = [] if header_ok else ["header"]
    if opened:
        options = rest[:rest.rindex(")")]
        rule["msg"] = next((v for v, _ in option_values(options, "msg")), "")
        rule["sid"] = next((int(v) for v, _ in option_values(options, "sid")), None)
        rule["contents"] = [(v, says_nocase(options[end:end + 50])) for v, end in option_values(options, "content")]
        rule["pcres"] = [(v, v[1:v.rindex("/")], v[v.rindex("/") + 1:]) for v, _ in option_values(options, "pcre")]
    else:
        errors.append("options")
    if rule["sid"] is None:
        errors.append("sid")
    rule["error"] = ", ".join(errors) or None
    return rule


def reasons(rule: dict):
    out = []
    err = rule["error"] or ""
    for r in ("header", "options", "sid"):
        if r in err:
            out.append(r)
    if any(raw == "" for raw, _ in (rule["contents"] or [])):
        out.append("empty content")
    for _raw, pat, flags in rule["pcres"] or []:
        try:
            pyregex.compile(pat, flags=pyregex.IGNORECASE if "i" in flags else 0)
        except Exception:
            out.append("regex")
            break
    return ", ".join(out) or None


def rule_set(feeds):
    """feeds: [(rule_file, body)]. Returns accepted rules as dicts with rule_file, rule_no."""
    accepted = []
    for rule_file, body in feeds:
        for no, text in enumerate(blocks_of(body), start=1):
            r = parse_block(text)
            if reasons(r) is None:
                r.update(rule_file=rule_file, rule_no=no)
                accepted.append(r)
    return accepted


def detect(streams, accepted):
    """streams: {(cap, src, sport, dst, dport): (direction, text)} -> list of alert tuples."""
    last = {}
    for r in sorted(accepted, key=lambda r: (r["rule_file"].encode(), r["rule_no"])):
        last[r["sid"]] = r
    regexes: dict = {}
    for r in accepted:
        for _raw, pat, flags in r["pcres"]:
            regexes.setdefault(r["sid"], []).append(
                pyregex.compile(pat, flags=pyregex.IGNORECASE if "i" in flags else 0))
    entries = []
    for r in accepted:
        for raw, nocase in r["contents"]:
            entries.append((raw.lower() if nocase else raw, r["sid"]))
    alerts = []
    for key, (direction, text) in streams.items():
        cap, src, sport, dst, dport = key
        for pattern, sid in entries:
            eff = last[sid]
            if eff["proto"].lower() != "tcp":
                continue
            if eff["sport"].lower() != "any" and eff["sport"] != str(sport):
                continue
            if eff["dport"].lower() != "any" and eff["dport"] != str(dport):
                continue
            arrow = eff["arrow"]
            if not ((arrow == "->" and direction == "a2b") or (arrow == "<-" and direction == "b2a")
                    or arrow == "<>"):
                continue
            occ = occurrences(text, pattern)
            if not occ:
                continue
            if not all(rx.search(text) for rx in regexes.get(sid, [])):
                continue
            for s, e in occ:
                alerts.append((cap, src, sport, dst, dport, direction, sid, eff["msg"], pattern, s, e))
    return alerts


# ---- capture files ---------------------------------------------------------------------

def ipv6_text(b: bytes) -> str:
    return socket.inet_ntop(socket.AF_INET6, b)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
        return True
    except ValueError:
        return False
