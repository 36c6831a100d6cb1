"""Response jobs checked against a plain-Python replay of the extraction rules."""

import json
from collections import defaultdict

import pytest

from touchline.plans import extraction

from .oracle import duck


def _parse(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, dict) or not body.rstrip().endswith("}"):
        return None
    return v


def _status(body):
    v = _parse(body)
    if v is None:
        return "invalid", None
    arr = v.get("response")
    n = len(arr) if isinstance(arr, list) else 0
    err = v.get("errors")
    present = err is not None and err != [] and err != {}
    if present and "Page parameter" in json.dumps(err, ensure_ascii=False):
        return "page_cap", n
    if present:
        return "transient", n
    return ("ok" if n >= 1 else "empty"), n


def _rows(d):
    df = duck(d, "SELECT * FROM api_responses")
    out = []
    for rec in df.to_dict("records"):
        rec["request"] = {k: (None if v is None or v != v else v) for k, v in rec["request"].items()}
        out.append(rec)
    return out


def _deciding(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (r["attempt"], r["response_id"]) > (best[k]["attempt"], best[k]["response_id"]):
            best[k] = r
    return best


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf001"])
def test_classify(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = {r["response_id"]: _status(r["body"]) for r in _rows(d)}
    got = {r["response_id"]: (r["status"], r["results"]) for r in extraction.classify_responses(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf001"])
def test_leagues_teams_and_pages(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = _rows(d)
    lk = _deciding([r for r in rows if r["endpoint"] == "leagues"],
                   lambda r: (r["run_ts"], r["request"]["name"], r["request"]["country"]))
    want_leagues = {}
    for k, r in lk.items():
        v = _parse(r["body"])
        arr = v.get("response") if v else None
        lid = None
        if isinstance(arr, list) and arr and isinstance(arr[0], dict):
            lid = (arr[0].get("league") or {}).get("id")
        want_leagues[k] = (lid, r["response_id"])
    got = {(str(r["run_ts"]), r["name"], r["country"]): (r["league_id"], r["found"])
           for r in extraction.resolve_league(spark, d).collect()}
    assert got == {(str(k[0]), k[1], k[2]): (v[0], v[0] is not None) for k, v in want_leagues.items()}
    run_league = {}
    for (run, _, _), (lid, rid) in sorted(want_leagues.items(), key=lambda kv: kv[1][1]):
        if lid is not None and run not in run_league:
            run_league[run] = lid
    tk = _deciding([r for r in rows if r["endpoint"] == "teams"],
                   lambda r: (r["run_ts"], r["request"]["league"], r["request"]["season"]))
    want_teams = set()
    for (run, league, season), r in tk.items():
        if run_league.get(run) != league:
            continue
        v = _parse(r["body"]) or {}
        for e in v.get("response") or []:
            tid = ((e or {}).get("team") or {}).get("id") if isinstance(e, dict) else None
            if tid is not None:
                want_teams.add((run, league, season, tid))
    got_teams = {(r["run_ts"], r["league_id"], r["season"], r["team_id"]) for r in extraction.resolve_teams(spark, d).collect()}
    assert {t[1:] for t in got_teams} == {t[1:] for t in want_teams}
    assert len(got_teams) == len(want_teams)

    pk = _deciding([r for r in rows if r["endpoint"] == "players"],
                   lambda r: (r["run_ts"], r["request"]["team"], r["request"]["page"]))
    seasons = defaultdict(set)
    for r in rows:
        if r["endpoint"] == "players":
            seasons[(r["run_ts"], r["request"]["team"])].add(r["request"]["season"])
    want_plan = {}
    for run, team in seasons:
        p1 = pk.get((run, team, 1))
        total = 1
        if p1 is not None and _status(p1["body"])[0] in ("ok", "empty"):
            t = ((_parse(p1["body"]) or {}).get("paging") or {}).get("total")
            if isinstance(t, int) and t >= 1:
                total = t
        caps = [p for p in range(1, total + 1) if (run, team, p) in pk and _status(pk[(run, team, p)]["body"])[0] == "page_cap"]
        first_cap = min(caps) if caps else None
        for p in range(1, total + 1):
            dr = pk.get((run, team, p))
            if first_cap is not None and p >= first_cap:
                st, rid = "capped", (dr["response_id"] if p == first_cap else None)
            elif dr is None:
                st, rid = "missing", None
            else:
                s = _status(dr["body"])[0]
                st = {"ok": "landed", "empty": "empty"}.get(s, "pending")
                rid = dr["response_id"]
            want_plan[(team, p, str(run))] = (st, rid)
    got_plan = {(r["team_id"], r["page"], str(r["run_ts"])): (r["status"], r["response_id"])
                for r in extraction.page_plan(spark, d).collect()}
    assert len(got_plan) == len(want_plan)
    assert sorted(got_plan.values(), key=str) == sorted(want_plan.values(), key=str)

    unpacked = extraction.unpack_responses(spark, d).collect()
    n_records = sum(len(_parse(r["body"])["response"]) for r in pk.values() if _status(r["body"])[0] == "ok")
    assert len(unpacked) == n_records
    for u in unpacked[:50]:
        src = pk[(u["run_ts"], u["team_id"], u["page"])] if (u["run_ts"], u["team_id"], u["page"]) in pk else None
        if src is not None:
            assert json.loads(u["record"]) == _parse(src["body"])["response"][u["line_no"] - 1]


def test_responses_to_landing_names_and_status_report(spark, sf01):
    lines = extraction.responses_to_landing(spark, sf01)
    rows = lines.collect()
    assert rows, "expected landed lines"
    for r in rows[:20]:
        stamp = r["run_ts"].strftime("%Y%m%d_%H%M%S")
        assert r["file_name"] == f"team_{r['team_id']}_page_{r['page']}_{stamp}.json"
        json.loads(r["line"])
    report = extraction.response_status_report(spark, sf01).collect()
    assert sum(r["responses"] for r in report) == duck(sf01, "SELECT count(*) AS n FROM api_responses").n[0]
    outcomes = extraction.extraction_run_report(spark, sf01).collect()
    assert {o["outcome"] for o in outcomes} <= {"ok", "failed"}
