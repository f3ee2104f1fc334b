"""A brute-force, single-process version of the raw-log chain used to check the Spark jobs.

It decodes every payload with Python's own parsers (``json.loads`` and
``ast.literal_eval``) and applies the cleaning rules row by row with pandas.
"""

from __future__ import annotations

import ast
import json
from datetime import datetime, timezone

import pandas as pd

DENY = {
    "type": {"quizquestion", "endgame", "quiz"},
    "event_custom": {1, 11, 12, 23, 24},
    "name": {"choice"},
    "subtype": {"wildcard"},
    "room_fqid": {"coast.trail"},
    "level": {23, 24},
}
NOTEBOOK_ROOMS = {"council_0.chamber", "council_1.chamber", "council_2.chamber"}
FORMATS = ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%fZ",
           "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%SZ")


def decode(payload):
    if payload is None:
        return None
    for parse in (json.loads, ast.literal_eval):
        try:
            v = parse(payload)
        except Exception:
            continue
        if isinstance(v, dict):
            return v
    return None


def parse_time(text):
    if not text:
        return None
    for fmt in FORMATS:
        try:
            if ".%f" in fmt:
                frac = text.split(".")[-1].rstrip("Z")
                if len(frac) != 3:
                    continue
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    return None


def _micros(t):
    if t is None:
        return None
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _flag(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    return int(v)


def _pair(v, i):
    if isinstance(v, (list, tuple)) and len(v) > i and v[i] is not None:
        return float(v[i])
    return None


def _num(v, kind):
    if v is None or isinstance(v, (list, dict)):
        return None
    try:
        return kind(float(v))
    except (TypeError, ValueError):
        return None


def _str(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def decoded_frame(raw: pd.DataFrame, min_lines: int = 5):
    raw = raw.copy()
    raw["payload"] = raw["event_data"].where(raw["event_data"].notna(), raw["event_data_complex"])
    raw["time_text"] = raw["timestamp"].where(raw["timestamp"].notna(), raw["client_time"])
    sizes = raw.groupby("file_path").size()
    big = set(sizes[sizes >= min_lines].index) if min_lines else set(sizes.index)
    lines = raw[raw["file_path"].isin(big)]
    rows, bad = [], []
    for r in lines.itertuples(index=False):
        d = decode(r.payload)
        if d is None:
            bad.append((r.file_path, r.seq, r.session_id, r.payload))
            continue
        rows.append(dict(
            file_path=r.file_path, seq=r.seq, session_id=r.session_id, batch_id=r.batch_id, time_text=r.time_text,
            type=_str(d.get("type")), subtype=_str(d.get("subtype")), name=_str(d.get("name")),
            fqid=_str(d.get("fqid")), room_fqid=_str(d.get("room_fqid")), text_fqid=_str(d.get("text_fqid")),
            text=_str(d.get("text")), cur_cmd_fqid=_str(d.get("cur_cmd_fqid")),
            event_custom=_num(d.get("event_custom"), int), level=_num(d.get("level"), int),
            page=_num(d.get("page"), int),
            room_x=_pair(d.get("room_coor"), 0), room_y=_pair(d.get("room_coor"), 1),
            screen_x=_pair(d.get("screen_coor"), 0), screen_y=_pair(d.get("screen_coor"), 1),
            start_time=_num(d.get("start_time"), int), end_time=_num(d.get("end_time"), int),
            fullscreen=_flag(d.get("fullscreen")), hq=_flag(d.get("hq")), music=_flag(d.get("music"))))
    dec = pd.DataFrame(rows)
    quarantine = pd.DataFrame(bad, columns=["file_path", "seq", "session_id", "payload"])
    return dec, quarantine


def _excluded(r) -> bool:
    for col, values in DENY.items():
        v = r[col]
        if v is not None and not (isinstance(v, float) and pd.isna(v)) and v in values:
            return True
    return r["subtype"] == "notebook" and r["room_fqid"] in NOTEBOOK_ROOMS


def clean(dec: pd.DataFrame) -> dict[str, pd.DataFrame]:
    dec = dec.astype(object).where(dec.notna(), None)
    kept = dec[[not _excluded(r) for _, r in dec.iterrows()]].copy()
    kept = kept.sort_values(["session_id", "file_path", "seq"])
    kept["index"] = kept.groupby("session_id").cumcount()
    kept = kept[~((kept["fqid"] == "act2_end") & (kept["type"] != "checkpoint"))].copy()
    excluded = kept.copy()
    kept["us"] = pd.Series([_micros(parse_time(t)) for t in kept["time_text"]], index=kept.index, dtype=object)
    out = []
    for sid, g in kept.groupby("session_id"):
        g = g.sort_values("index").copy()
        us = [u for u in g["us"] if u is not None]
        base = min(us) if us else None
        g["elapsed_time"] = pd.Series([None if (u is None or base is None) else (u - base) // 1000 for u in g["us"]],
                                      index=g.index, dtype=object)
        out.append(g)
    clocked = pd.concat(out)
    trimmed = []
    for sid, g in clocked.groupby("session_id"):
        g = g.sort_values("index")
        keep = pd.Series(True, index=g.index)
        for k in (1, 2, 3):
            cp = g[(g["type"] == "checkpoint") & (g["fqid"] == f"act{k}_end_c")]
            if len(cp) == 0:
                continue
            cp_t = cp.iloc[0]["elapsed_time"]
            if cp_t is None:
                continue
            drop = (g["text_fqid"] == f"council_{k - 1}.chamber.act{k}_end_c") & g["elapsed_time"].map(
                lambda t: t is not None and t > cp_t)
            keep &= ~drop
        trimmed.append(g[keep])
    trimmed = pd.concat(trimmed)
    rebased = []
    for sid, g in trimmed.groupby("session_id"):
        starts = g[g["text_fqid"] == "guild.attic.intro"]["index"]
        if len(starts) == 0:
            continue
        g = g.copy()
        g["index"] = g["index"] - starts.min()
        rebased.append(g)
    rebased = pd.concat(rebased)
    return {"excluded": excluded, "clocked": clocked, "trimmed": trimmed, "rebased": rebased}


def outcomes(dec: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in dec.groupby("session_id"):
        cmds = set(x for x in g["cur_cmd_fqid"] if x is not None)
        for t in range(1, 19):
            r = rules[rules["target"] == t]
            ok = any(m in cmds for m in r[r["is_ok"]]["marker"])
            fail = any(m in cmds for m in r[~r["is_ok"]]["marker"])
            correct = None if not ok else (0.0 if fail else 1.0)
            rows.append((f"{sid}_q{t}", sid, t, correct))
    return pd.DataFrame(rows, columns=["session_key", "session_id", "target", "correct"])


def conform(rebased: pd.DataFrame) -> pd.DataFrame:
    """Cleaned lines in the shape of the event log."""
    rows = []
    for r in rebased.to_dict("records"):
        named = r["type"] is not None and r["subtype"] is not None
        span = None if r["start_time"] is None or r["end_time"] is None else r["end_time"] - r["start_time"]
        stage = None if r["level"] is None else next((s for top, s in ((4, "0-4"), (12, "5-12"), (22, "13-22")) if r["level"] <= top), None)
        rows.append({
            **{c: r[c] for c in ("session_id", "index", "elapsed_time", "name", "level", "page", "room_fqid", "text_fqid", "fullscreen", "hq", "music")},
            "event_name": "checkpoint" if r["type"] == "checkpoint" else f"{r['subtype']}_{r['type']}" if named else None,
            "room_coor_x": r["room_x"], "room_coor_y": r["room_y"], "screen_coor_x": r["screen_x"], "screen_coor_y": r["screen_y"],
            "hover_duration": span, "level_group": stage,
            "text": None if r["text"] == "null" else r["text"], "fqid": None if r["fqid"] == "0" else r["fqid"]})
    return pd.DataFrame(rows, dtype=object)


def dialects(raw: pd.DataFrame) -> pd.DataFrame:
    """Each file's share of payloads with a double-quoted key, and what it says about the file."""
    rows = []
    for path, lines in raw.groupby("file_path"):
        payloads = [a if isinstance(a, str) else b for a, b in zip(lines["event_data"], lines["event_data_complex"])]
        share = sum(isinstance(p, str) and '"fqid"' in p for p in payloads) / len(payloads)
        rows.append((path, share, "python" if share < 0.7 else "json"))
    return pd.DataFrame(rows, columns=["file_path", "json_share", "dialect"])
